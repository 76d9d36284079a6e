"""CLI entry point for `python -m reeltally` and `spark-submit`."""

from reeltally.cli import main

if __name__ == "__main__":
    main()
