"""CLI entry point for `python -m feedops` and `spark-submit`."""

from feedops.cli import main

if __name__ == "__main__":
    main()
