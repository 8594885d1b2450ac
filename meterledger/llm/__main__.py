"""``python -m meterledger.llm``: run a corpus report and write it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterledger.llm import queries
from meterledger.session import open_session

REPORTS = {
    name: job for name, job in inspect.getmembers(queries) if name.endswith("_report")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report named on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m meterledger.llm",
        description="Reports on a corpus of documents.",
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    session = spark or open_session(master=args.master)
    REPORTS[args.name](session, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
