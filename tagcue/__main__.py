"""CLI entry point for `python -m tagcue` and spark-submit."""

from tagcue.cli import main

if __name__ == "__main__":
    main()
