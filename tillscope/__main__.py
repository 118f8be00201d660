"""Run one job over a folder of till tables and write its result as Parquet.

    python -m tillscope branch_executive_summaries /data/tills /data/out/summaries

Two jobs build dashboards from Feather exports. The first prepares an export and
answers some date ranges; the second answers more of them from what the first
prepared, without reading the lines again:

    python -m tillscope export_dashboards /data/exports /data/out/spring \\
        --column sales_date=Day --column waiter= --date-format dd.MM.yyyy \\
        --dates 2024-03-01:2024-05-31 --branch Bandung --branch Jakarta
    python -m tillscope more_dashboards /data/out/spring/prepared /data/out/june --dates 2024-06-01:2024-06-30

The output path must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillscope.operators.day_facts import open_day_facts
from tillscope.plans import jobs
from tillscope.plans.dashboard import dashboard_refresh
from tillscope.plans.export_dashboards import prepare_export, selection_dashboards
from tillscope.plans.loading import incremental_load_uploads
from tillscope.schema import ROLE_BY_COLUMN
from tillscope.sources.feather import read_feather

RUNNABLE = {name: getattr(jobs, name) for name in jobs.__all__}
RUNNABLE["dashboard_refresh"] = dashboard_refresh
RUNNABLE["incremental_load_uploads"] = incremental_load_uploads
EXPORT_JOBS = ("export_dashboards", "more_dashboards")


def _column(text: str) -> tuple[str, str | None]:
    role, equals, header = text.partition("=")
    if not equals or role not in ROLE_BY_COLUMN:
        raise argparse.ArgumentTypeError(f"'{text}' is not ROLE=COLUMN with a role of {', '.join(ROLE_BY_COLUMN)}")
    return role, header or None


def _dates(text: str) -> tuple[str, str]:
    first, colon, last = text.partition(":")
    if not colon:
        raise argparse.ArgumentTypeError(f"'{text}' is not FIRST:LAST")
    return first, last


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*RUNNABLE, *EXPORT_JOBS]), metavar="job", help="the job to run")
    parser.add_argument("data", help="folder with pos_lines, pos_export_raw and uploads Parquet tables; "
                                     "for export_dashboards the Feather files, for more_dashboards the prepared folder")
    parser.add_argument("out", help="where to write the result (must not exist)")
    chosen = parser.add_argument_group("dashboards from exports")
    chosen.add_argument("--dates", type=_dates, action="append", default=[], metavar="FIRST:LAST",
                        help="days to cover, both included; repeat it for more dashboards")
    chosen.add_argument("--branch", action="append", metavar="NAME", help="a branch to cover, by default all; may be repeated")
    chosen.add_argument("--column", type=_column, action="append", default=[], metavar="ROLE=COLUMN",
                        help="the export's column for a role, nothing to leave the role out; may be repeated")
    chosen.add_argument("--date-format", action="append", default=[], metavar="PATTERN",
                        help="a date pattern to accept besides the usual ones; may be repeated")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    from_export = args.job in EXPORT_JOBS
    if from_export != bool(args.dates):
        parser.error(f"{args.job} needs --dates" if from_export else f"{args.job} takes no --dates")
    if (args.column or args.date_format) and args.job != "export_dashboards":
        parser.error("--column and --date-format belong to export_dashboards")
    if args.branch and not from_export:
        parser.error(f"{args.job} takes no --branch")

    spark = SparkSession.builder.appName(f"tillscope-{args.job}").getOrCreate()
    if not from_export:
        RUNNABLE[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
        return
    if args.job == "export_dashboards":
        facts = prepare_export(read_feather(spark, args.data), f"{args.out}/prepared", dict(args.column), args.date_format)
    else:
        facts = open_day_facts(spark, f"{args.data}/day_facts")
    figures = selection_dashboards(facts, f"{args.out}/dashboards", args.dates, args.branch)
    figures.write.mode("errorifexists").parquet(f"{args.out}/figures")


if __name__ == "__main__":
    main()
