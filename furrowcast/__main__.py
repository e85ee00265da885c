"""CLI entry point for `python -m furrowcast` and spark-submit."""

from furrowcast.cli import main

if __name__ == "__main__":
    main()
