"""Command-line interface for running jobs on CSV files and predefined queries on Parquet tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.jobs.end_to_end import run_all_stages
from clicktrail.jobs.loading import analyze_files, rejection_counts
from clicktrail.jobs.recommending import MODEL_NAMES
from clicktrail.plans import (
    deliveries,
    evaluations,
    learning,
    live,
    neighbors,
    recommendations,
    reports,
    sessions,
    training,
)
from clicktrail.plans.inputs import Inputs
from clicktrail.recommender import ModelServer, Recommender
from clicktrail.session import build_session
from clicktrail.sources.deliveries import read_lines, parse_sessions
from clicktrail.sources.tables import write_table

_QUERY_MODULES = (
    sessions,
    reports,
    deliveries,
    training,
    neighbors,
    recommendations,
    evaluations,
    learning,
    live,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    result = named_queries()[args.name](build_session(args.master), args.data)
    (write_table(result, f"{args.out}/{args.name}") if args.out else result).show(
        truncate=60
    )


def _run_all(args: argparse.Namespace) -> None:
    inputs = Inputs(build_session(args.master), args.data)
    run_all_stages(inputs.visits, inputs.items, inputs.users, args.out).show()


def _print_rejections(spark: SparkSession, folder: str) -> None:
    for feed, reason, line_count in sorted(rejection_counts(spark, folder).collect()):
        print(
            f"rejected {line_count} line(s), see {folder}/{feed}/rejected: {reason}",
            file=sys.stderr,
        )


def _analyze(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    analysis = analyze_files(spark, args.items, args.users, args.events, args.out)
    _print_rejections(spark, args.out)
    for table in analysis:
        table.show(truncate=False)


def _trained(args: argparse.Namespace) -> Recommender:
    spark = build_session(args.master)
    recommender = Recommender.from_csv(
        spark, args.items, args.users, args.events, args.out
    )
    _print_rejections(spark, args.out)
    recommender.train(args.model, args.top_n).save(f"{args.out}/{args.model}_model")
    return recommender


def _recommend(args: argparse.Namespace) -> None:
    print(",".join(map(str, _trained(args).recommend_one(args.seeds))))


def _serve(args: argparse.Namespace) -> None:
    if bool(args.seeds) == bool(args.requests) or bool(args.requests) != bool(args.out):
        sys.exit("give either the items of one session, or --requests and --out")
    server = ModelServer.load(build_session(args.master), args.stored)
    if args.seeds:
        print(",".join(map(str, server.recommend_one(args.seeds, args.top_n))))
    else:
        write_table(
            server.recommend(server.spark.read.parquet(args.requests), args.top_n),
            args.out,
        ).show()


def _evaluate(args: argparse.Namespace) -> None:
    test_sessions = parse_sessions(
        read_lines(build_session(args.master), args.sessions)
    )
    _trained(args).evaluate(
        test_sessions, f"{args.out}/{args.model}_evaluation"
    ).summary.show()


def _parser() -> argparse.ArgumentParser:
    file_options = argparse.ArgumentParser(add_help=False)
    for name in ("items", "users", "events"):
        file_options.add_argument(
            f"--{name}", required=True, help=f"CSV file, folder or glob of {name}"
        )
    file_options.add_argument(
        "--out",
        required=True,
        help="folder for the loaded rows, the rejected lines and the results",
    )
    model_options = argparse.ArgumentParser(add_help=False, parents=[file_options])
    model_options.add_argument("--model", choices=MODEL_NAMES, default="attribute")
    model_options.add_argument(
        "--top-n",
        type=int,
        help="length of an answer; by default 5 for attribute and 10 otherwise",
    )
    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument("--data", required=True, help="folder of Parquet tables")

    parser = argparse.ArgumentParser(
        prog="clicktrail", description="Session analytics and recommendation on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command(
        "analyze", _analyze, "report on the sessions in CSV files", file_options
    )
    recommend = add_command(
        "recommend",
        _recommend,
        "train on CSV files and answer one session",
        model_options,
    )
    recommend.add_argument(
        "seeds", type=int, nargs="+", help="the items visited so far, in order"
    )
    serve = add_command(
        "serve", _serve, "answer one session or a table of requests from a saved model"
    )
    serve.add_argument(
        "--stored", required=True, help="folder of the model, such as OUT/hybrid_model"
    )
    serve.add_argument(
        "--top-n", type=int, help="length of an answer; by default the model's own"
    )
    serve.add_argument("--requests", help="Parquet table with query_id and item_ids")
    serve.add_argument("--out", help="folder for the answers to --requests")
    serve.add_argument(
        "seeds", type=int, nargs="*", help="the items visited so far, in order"
    )
    evaluate = add_command(
        "evaluate",
        _evaluate,
        "train on CSV files and measure the hit rate",
        model_options,
    )
    evaluate.add_argument(
        "--sessions", required=True, help="CSV file, folder or glob of test sessions"
    )
    run_all = add_command(
        "run-all",
        _run_all,
        "clean, analyze, export, train and evaluate; resumes after a stop",
        table_options,
    )
    run_all.add_argument("--out", required=True, help="folder for the stages")
    add_command("list", _list, "name and describe the ready-made queries")
    query = add_command(
        "query", _query, "run a ready-made query and show its first rows", table_options
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "--out",
        help="folder in which to store the whole result, under the query's name",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser().parse_args(argv)
    args.run(args)
