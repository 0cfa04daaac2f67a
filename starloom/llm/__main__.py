"""Run one corpus job over a folder of tables, and save its result."""

import argparse
from collections.abc import Sequence

from starloom.llm.jobs import JOBS
from starloom.scratch import releasing_results
from starloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starloom.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--sources", required=True, help="folder of the corpus's tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    with releasing_results():
        JOBS[args.job](build_session(), args.sources).write.parquet(args.output)


if __name__ == "__main__":
    main()
