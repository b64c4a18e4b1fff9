"""Command-line entry point for the corpus jobs: ``python -m catchment.llm``."""

from __future__ import annotations

from collections.abc import Sequence

from catchment.cli import discover_jobs, run_command
from catchment.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "catchment.llm", "Text for language-model training.", discover_jobs(jobs), argv
    )


if __name__ == "__main__":
    main()
