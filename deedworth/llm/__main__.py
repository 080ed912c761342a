"""Command-line interface: ``python -m deedworth.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from deedworth.llm import queries
from deedworth.session import build_session
from deedworth.sources.outputs import Output

JOBS = {
    job.__name__: job
    for job in (
        queries.near_duplicate_components,
        queries.quality_scores,
        queries.packed_sequences,
        queries.toxicity_scores,
        queries.archived_pages,
        queries.predicted_languages,
        queries.language_model_scores,
        queries.document_fingerprints,
        queries.benchmark_leaks,
        queries.piece_ids,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and publish its output table as ``result``."""
    parser = argparse.ArgumentParser(
        prog="deedworth.llm",
        description=queries.__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        default="output",
        help="folder for the results (default: %(default)s)",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)

    spark = build_session(options.master)
    job = JOBS[options.job]
    job_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    output = Output(spark, options.output) / "result"
    output.write(job(spark, options.data, **job_kwargs))
    print(f"The result is in {output.current()}")


if __name__ == "__main__":
    main()
