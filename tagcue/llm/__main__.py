"""CLI entry point for the corpus jobs: `python -m tagcue.llm`."""

from tagcue.cli import main
from tagcue.llm import jobs

if __name__ == "__main__":
    main(own_jobs=jobs)
