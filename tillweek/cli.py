"""Run the library's jobs from the command line. A failed job exits with a non-zero status."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.plans.ingest.cycle import Deliveries, run_ingest_cycle
from tillweek.plans.ingest.feed_files import load_feed_files
from tillweek.plans.quality.readiness import check_readiness
from tillweek.plans.summary.backfill import backfill_snapshots
from tillweek.plans.summary.export import export_summary
from tillweek.plans.summary.incremental import IncrementalSummary
from tillweek.plans.summary.keyed_totals import merge_totals, sum_by_hash_key
from tillweek.plans.summary.refresh import SummaryInputs, refresh_summary
from tillweek.reports import REPORTS, REPORT_MODULES, accepts_parameter
from tillweek.session import build_session
from tillweek.sources.delimited import PublishedCsv
from tillweek.sources.inputs import input_path
from tillweek.sources.scratch import temporary_stages
from tillweek.sources.targets import publish, read_target


def _check(options: Namespace) -> None:
    """Validate the weekly summary inputs and fail on any blocking issue."""
    results = sorted(check_readiness(_load_inputs(options), options.rules).collect())
    for result in results:
        print(f"{result.check_nm:<28}{result.status_cd:<10}{result.problem_count}")
    if blocking_checks := [
        result.check_nm for result in results if result.status_cd == "blocking"
    ]:
        raise SystemExit(f"Not ready for a refresh: {', '.join(blocking_checks)}")


def _refresh(options: Namespace) -> None:
    """Rebuild the weekly summary and overwrite the target."""
    inputs = _load_inputs(options)
    refresh_summary(
        inputs, options.target, options.rules, options.cutoff, options.partitioned
    )


def _cycle(options: Namespace) -> None:
    """Apply feed deliveries, restatements and store changes, then publish the summary."""
    inputs = _load_inputs(options)
    deliveries = Deliveries.read(build_session(), options.deliveries)
    run_ingest_cycle(
        inputs,
        deliveries,
        options.state,
        options.target,
        options.rules,
        options.cycle_name,
    )


def _update(options: Namespace) -> None:
    """Incrementally update the weekly summary from one new load, passed as --pos."""
    job = IncrementalSummary(
        build_session(), options.state, options.target, options.rules
    )
    job.update(options.load_name, _load_inputs(options), options.replace)


def _backfill(options: Namespace) -> None:
    """Build snapshots of the point-of-sale section as of past dates."""
    _, *tables = _load_inputs(options)
    backfill_snapshots(
        *tables, options.cutoffs, options.target, options.rules, options.rebuild
    )


def _merge_totals(options: Namespace) -> None:
    """Merge the current sales totals into a table keyed by the summary's hash."""
    _, *tables = _load_inputs(options)
    changes = merge_totals(sum_by_hash_key(*tables, options.rules), options.target)
    changes.groupBy("change_cd").count().show()


def _export(options: Namespace) -> None:
    """Export a published summary as CSV files and print each section's directory."""
    spark = build_session()
    export_summary(read_target(spark, options.summary), options.target)
    for section, section_dir in PublishedCsv(spark, options.target).parts().items():
        print(section, section_dir)


def _load_files(options: Namespace) -> None:
    """Load new feed files, and quarantine their malformed lines."""
    load_feed_files(build_session(), options.landing, options.target)


def _run(options: Namespace) -> None:
    """Run a report by name."""
    report, kwargs = REPORTS[options.report], {}
    if accepts_parameter(report, "rules"):
        kwargs["rules"] = options.rules
    if options.target:
        if not accepts_parameter(report, "target"):
            raise SystemExit(
                f"{options.report} stores nothing itself; use --output instead"
            )
        kwargs["target"] = options.target
    result = report(build_session(), options.data_dir, **kwargs)
    if options.output:
        publish(result, options.output)
    else:
        result.show(truncate=False)


def _list(options: Namespace) -> None:
    """List the reports."""
    for module in REPORT_MODULES:
        print(_docstring_summary(module))
        for name in module.__all__:
            print(f"  {name:<31}{_docstring_summary(REPORTS[name])}")


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _load_inputs(options: Namespace) -> SummaryInputs:
    locations = {name: getattr(options, name) for name in SummaryInputs._fields}
    for name, location in locations.items():
        if not location and not options.data_dir:
            raise SystemExit(f"Give --{name} or --data-dir")
        locations[name] = location or input_path(options.data_dir, name)
    return SummaryInputs.locate(build_session(), **locations)


def _read_rules(path: str) -> ReportingRules:
    return ReportingRules.from_mapping(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )


def _build_rule_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--rules", type=_read_rules, default=DEFAULT_RULES, help="JSON file"
    )
    return parser


def _build_input_parser() -> ArgumentParser:
    parser = _build_rule_parser()
    parser.add_argument(
        "--data-dir", help="folder with a <name>.parquet for each input"
    )
    for name in SummaryInputs._fields:
        parser.add_argument(
            f"--{name}", help="table or path, in place of the one in --data-dir"
        )
    return parser


def _build_summary_parser() -> ArgumentParser:
    parser = _build_input_parser()
    parser.add_argument("--target", required=True, help="where the result is published")
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tillweek", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    summary_parser = _build_summary_parser()

    def add_command(
        name: str, job: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("check", _check, _build_input_parser())

    refresh = add_command("refresh", _refresh, summary_parser)
    refresh.add_argument(
        "--cutoff", type=date.fromisoformat, help="default: found from the feeds"
    )
    refresh.add_argument(
        "--partitioned", action="store_true", help="part a new target by week"
    )

    cycle = add_command("cycle", _cycle, summary_parser)
    cycle.add_argument(
        "--deliveries", required=True, help="folder with lines and change logs"
    )
    cycle.add_argument("--state", required=True, help="folder for the updated tables")
    cycle.add_argument(
        "--cycle-name", help="a cycle of one name goes on where it was stopped"
    )

    update = add_command("update", _update, summary_parser)
    update.add_argument(
        "--load-name", required=True, help="a load of one name counts only once"
    )
    update.add_argument(
        "--state", required=True, help="folder for what later updates need"
    )
    update.add_argument(
        "--replace", action="store_true", help="put it for the load of that name"
    )

    backfill = add_command("backfill", _backfill, summary_parser)
    backfill.add_argument("cutoffs", type=date.fromisoformat, nargs="+")
    backfill.add_argument(
        "--rebuild", action="store_true", help="also redo finished snapshots"
    )

    add_command("merge-totals", _merge_totals, summary_parser)

    export = add_command("export", _export)
    export.add_argument(
        "--summary", required=True, help="the target of an earlier refresh"
    )
    export.add_argument("--target", required=True, help="folder for the files")

    load_files = add_command("load-files", _load_files)
    load_files.add_argument(
        "--landing", required=True, help="folder that the feeds deliver to"
    )
    load_files.add_argument(
        "--target", required=True, help="folder for rows and quarantine"
    )

    run = add_command("run", _run, _build_rule_parser())
    run.add_argument(
        "report", choices=REPORTS, metavar="report", help="a name that 'list' shows"
    )
    run.add_argument("--data-dir", required=True, help="folder with the input tables")
    run.add_argument(
        "--target", help="where a job keeps its own tables; default: scratch space"
    )
    run.add_argument(
        "--output", help="publish the result here instead of printing its first rows"
    )

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillweek").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    with temporary_stages():
        options.job(options)
