"""Command line: rank the pages of a wiki dump.

    spark-submit -m linkrank INPUT OUTPUT [ALPHA ITERATIONS K] [--strict] [--all-ranks]
    python -m linkrank INPUT OUTPUT [ALPHA ITERATIONS K] [--strict] [--all-ranks]

INPUT is a text file or folder of ``name:html`` lines (plain or compressed);
OUTPUT must not exist yet. It receives ``TopKRanks`` (one file of
``(name,rank)`` lines, best first), ``Rejects`` (unusable records with their
reason) and, with ``--all-ranks``, ``AllRanks``. ALPHA is the teleport
probability (default 0.15), then the number of iterations (10) and of pages
to list (100).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkrank.operators.rank import DEFAULT_ALPHA, DEFAULT_ITERATIONS, DEFAULT_K, check_parameters
from linkrank.plans.dump import LENIENT, STRICT, run_ranking_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank", description="Rank the pages of a wiki dump by their links.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("alpha", nargs="?", type=float, default=DEFAULT_ALPHA)
    parser.add_argument("iterations", nargs="?", type=int, default=DEFAULT_ITERATIONS)
    parser.add_argument("k", nargs="?", type=int, default=DEFAULT_K)
    parser.add_argument("--strict", action="store_true", help="accept only well-formed XHTML pages")
    parser.add_argument("--all-ranks", action="store_true", help="also write the rank of every page")
    args = parser.parse_args(argv)
    try:
        check_parameters(args.alpha, args.iterations, args.k)
    except ValueError as err:
        parser.error(str(err))
    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    run_ranking_job(
        spark,
        args.input,
        args.output,
        alpha=args.alpha,
        iterations=args.iterations,
        k=args.k,
        mode=STRICT if args.strict else LENIENT,
        write_all=args.all_ranks,
    )


if __name__ == "__main__":
    main()
