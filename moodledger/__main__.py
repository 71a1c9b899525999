"""Command line: run the batch jobs over a folder of source tables.

    python -m moodledger study DATA_DIR OUT_DIR
    python -m moodledger model DATA_DIR OUT_DIR [--trees 350] [--starts 20]
    python -m moodledger model ENRICHED.csv OUT_DIR --enriched
    python -m moodledger dashboard RESULTS_DIR [--accounts A,B,...]
"""

from __future__ import annotations

import argparse

from .plans import jobs
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodledger")
    sub = parser.add_subparsers(dest="command", required=True)
    study = sub.add_parser("study", help="profile, enrich and write every study table")
    study.add_argument("data_dir")
    study.add_argument("out_dir")
    model = sub.add_parser("model", help="build features, train, evaluate, cluster and save results")
    model.add_argument("data_dir")
    model.add_argument("out_dir")
    model.add_argument("--enriched", action="store_true", help="the input is a CSV file of enriched fills")
    model.add_argument("--trees", type=int, default=350)
    model.add_argument("--starts", type=int, default=20)
    dash = sub.add_parser("dashboard", help="print the dashboard views of saved results")
    dash.add_argument("results_dir")
    dash.add_argument("--accounts", default=None, help="comma-separated accounts; empty selects all")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's default")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "study":
        jobs.run_study(spark, args.data_dir, args.out_dir).show(100, truncate=False)
    elif args.command == "model":
        out = jobs.run_model(
            spark, None if args.enriched else args.data_dir, args.out_dir, trees=args.trees, n_init=args.starts,
            enriched_csv=args.data_dir if args.enriched else None,
        )
        out["summary"].show(truncate=False)
        out["metrics"].show(truncate=False)
    else:
        accounts = None if args.accounts is None else [a for a in args.accounts.split(",") if a]
        for name, df in jobs.dashboard_views(spark, args.results_dir, accounts).items():
            print(f"== {name}")
            df.show(20, truncate=False)


if __name__ == "__main__":
    main()
