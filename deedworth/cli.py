"""Command-line interface: list jobs, run a job, or generate a price submission from train and test CSV files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from deedworth.catalog import JOBS
from deedworth.operators.forest import ForestSettings
from deedworth.plans import submitting
from deedworth.session import build_session
from deedworth.sources.outputs import Output

_SUBMISSION_JOBS = {
    "ridge": submitting.ridge_submission_from_files,
    "forest": submitting.forest_submission_from_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("deedworth").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        default="output",
        help="folder for the results (default: %(default)s)",
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--max-depth",
        type=int,
        help="depth limit of the trees, for jobs that grow a forest",
    )

    parser = argparse.ArgumentParser(
        prog="deedworth", description="Price property deeds on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job and publish its result"
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.set_defaults(command=_run_job)

    submit = subparsers.add_parser(
        "submit", parents=[common_parser], help="price the deeds of a test CSV file"
    )
    submit.add_argument(
        "--train",
        default=submitting.TRAIN_PATH,
        help="deeds with prices (default: %(default)s)",
    )
    submit.add_argument(
        "--test",
        default=submitting.TEST_PATH,
        help="deeds to be priced (default: %(default)s)",
    )
    submit.add_argument(
        "--model",
        choices=_SUBMISSION_JOBS,
        default="ridge",
        help="the model (default: %(default)s)",
    )
    submit.set_defaults(command=_write_submission)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
    )


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = JOBS[options.job]
    output = Output(spark, options.output) / "result"
    output.write(job(spark, options.data, **_select_job_options(job, options))).show()
    print(f"The result is in {output.current()}")


def _write_submission(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = _SUBMISSION_JOBS[options.model]
    job(spark, options.train, options.test, **_select_job_options(job, options))
    print(
        f"The submission is in {(Output(spark, options.output) / 'submission').current()}"
    )


def _select_job_options(job: Callable, options: argparse.Namespace) -> dict:
    """Build keyword arguments from the common CLI options that the job accepts."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if "output_dir" in parameters else {}
    if options.max_depth is not None:
        if "settings" not in parameters or not isinstance(
            parameters["settings"].default, ForestSettings
        ):
            raise SystemExit("--max-depth applies only to jobs that grow a forest")
        job_kwargs["settings"] = replace(
            parameters["settings"].default, max_depth=options.max_depth
        )
    return job_kwargs
