"""Entry point for ``python -m deedworth`` and ``spark-submit``."""

from deedworth.cli import main

if __name__ == "__main__":
    main()
