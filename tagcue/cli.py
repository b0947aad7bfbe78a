"""Recommend hashtags: collect pairs, train a model and serve a feed with it, all under one base folder."""

import argparse
import datetime
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from types import ModuleType

from pyspark.sql import SparkSession

from tagcue import catalogue
from tagcue.kinds import ALL_KINDS, MODEL_KINDS
from tagcue.operators.cooccurrence import MAX_INDICATORS, TrainingSettings
from tagcue.operators.downsampling import MAX_INTERACTIONS, SEED
from tagcue.operators.scoring import TAGS_PER_MESSAGE, TAGS_PER_QUERY
from tagcue.plans import collection, recommendations, training
from tagcue.session import build_session
from tagcue.sources.feed import stream_feed_files
from tagcue.sources.folders import Folder
from tagcue.sources.models import ModelStore, write_serving_model
from tagcue.sources.pages import ENTITIES_FIELD, read_page_files
from tagcue.sources.pair_files import pair_file_versions
from tagcue.sources.tables import SCHEMAS
from tagcue.streaming.rollout import ReloadingRecommender
from tagcue.streaming.serving import ReportWriter, ServingSettings, resolve_run_folder


def collect(args: argparse.Namespace) -> None:
    """Turn saved search responses into the four pair files."""
    base = Folder(_get_or_create_session(), args.base)
    pages = read_page_files(base.spark, args.pages)
    if args.max_messages:
        pages = collection.filter_accepted_pages(pages, args.max_messages)
    collection.collect(pages, base, args.entities_field, args.append)
    print(f"pair files: {pair_file_versions(base).current().path}")


def train(args: argparse.Namespace) -> None:
    """Train indicators on the pair files and publish them as the next model version."""
    settings = TrainingSettings(
        kinds=args.kinds,
        max_indicators=args.max_indicators,
        max_interactions=args.max_interactions or None,
        seed=args.seed,
        attracting_only=args.attracting_only,
        drop_placeholders=args.drop_placeholders,
        drop_words=args.drop_words,
    )
    base = Folder(_get_or_create_session(), args.base)
    training.train(
        base, settings, Folder(base.spark, args.pairs) if args.pairs else None
    )
    print(f"model: {ModelStore(base).versions.current().path}")


def export(args: argparse.Namespace) -> None:
    """Write a published model as the tables `model_cells` and `model_dictionary`, which the jobs of `run` read."""
    spark = _get_or_create_session()
    write_serving_model(
        ModelStore(Folder(spark, args.base)).load(args.version),
        Folder(spark, args.data_dir),
    )


def ask(args: argparse.Namespace) -> None:
    """Print the best hashtags for some texts, by the current model's word indicators."""
    base = Folder(_get_or_create_session(), args.base)
    queries = base.spark.createDataFrame(
        list(enumerate(args.texts)), SCHEMAS["word_queries"]
    )
    answers = recommendations.recommend_for_queries(
        queries, ModelStore(base).load(), args.count
    )
    for answer in answers.orderBy("query_id", "rank").head(
        len(args.texts) * args.count
    ):
        print(f"{args.texts[answer.query_id]}\t{answer.tag}\t{answer.score}")


def serve(args: argparse.Namespace) -> None:
    """Recommend hashtags for the messages that land in a folder. A restart goes on where it stopped."""
    settings = ServingSettings(
        count=args.count,
        kind_weights=dict(args.weights),
        skip_used_tags=args.skip_used_tags,
        as_in_training=args.as_in_training,
        track=args.track,
    )
    base = Folder(_get_or_create_session(), args.base)
    if args.reports:
        job = ReportWriter(
            resolve_run_folder(base, "reports", args.fresh),
            ModelStore(base).load(),
            settings,
        )
    else:
        job = ReloadingRecommender(
            resolve_run_folder(base, "serving", args.fresh), ModelStore(base), settings
        )
    print(f"output: {job.folder.path}")
    feed = stream_feed_files(base.spark, args.feed or (base / "feed").create().path)
    job.start(feed, args.every).awaitTermination()


def run(args: argparse.Namespace) -> None:
    """Run one job on a folder of tables."""
    job = args.known_jobs[args.job]
    options = dict(args.set) | ({"out_dir": args.out} if args.out else {})
    accepted = catalogue.parameters(job)[2:]
    if unknown := sorted(options.keys() - set(accepted)):
        raise ValueError(
            f"{args.job} has no parameter {', '.join(unknown)}; it has {', '.join(accepted) or 'none'}"
        )
    result = job(_get_or_create_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def jobs(args: argparse.Namespace) -> None:
    """List the jobs that `run` knows, or describe one in full."""
    if args.job:
        print(inspect.getdoc(args.known_jobs[args.job]))
        return
    for name, job in args.known_jobs.items():
        print(f"{name:32}{catalogue.get_job_summary(job)}")


def build_parser(own_jobs: ModuleType | None = None) -> argparse.ArgumentParser:
    """All commands, or for a module with its `own_jobs` just `run` and `jobs`."""
    known_jobs = (
        catalogue.get_module_jobs(own_jobs) if own_jobs else catalogue.get_all_jobs()
    )
    name, description = (
        (own_jobs.__package__, own_jobs.__doc__) if own_jobs else ("tagcue", __doc__)
    )
    parser = argparse.ArgumentParser(prog=name, description=description)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def options_of(action: Callable) -> Callable:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action, known_jobs=known_jobs)
        return command.add_argument

    if not own_jobs:
        _add_model_commands(options_of)

    add = options_of(run)
    add(
        "job",
        choices=known_jobs,
        metavar="job",
        help="a name that the command `jobs` lists",
    )
    add("data_dir", help="folder of input tables")
    add(
        "--out",
        help="folder for what the job writes; give the same one again to resume",
    )
    add(
        "--set",
        nargs="+",
        type=_parameter,
        default=(),
        metavar="NAME=VALUE",
        help="further parameters of the job",
    )
    add(
        "--save",
        help="write the result as Parquet to this new folder instead of showing its first rows",
    )

    add = options_of(jobs)
    add("job", nargs="?", choices=known_jobs, metavar="job", help="the job to describe")
    return parser


def main(argv: Sequence[str] | None = None, own_jobs: ModuleType | None = None) -> None:
    parser = build_parser(own_jobs)
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (FileNotFoundError, FileExistsError, ValueError) as problem:
        parser.exit(1, f"{parser.prog}: {problem}\n")


def _add_model_commands(options_of: Callable) -> None:
    add = options_of(collect)
    add("pages", help="folder of responses, one per file; each subfolder is a run")
    add("base", help="base folder")
    add(
        "--append",
        action="store_true",
        help="add to the current pair files instead of replacing them",
    )
    add(
        "--entities-field",
        default=ENTITIES_FIELD,
        help="the field of a message with its hashtags and mentions",
    )
    add(
        "--max-messages",
        type=_positive,
        help="apply the paging rule: end a run after so many messages",
    )

    add = options_of(train)
    add("base", help="base folder")
    add(
        "--pairs",
        help="train on the pair files in this folder instead of the collected ones",
    )
    add(
        "--kinds",
        nargs="+",
        choices=ALL_KINDS,
        default=MODEL_KINDS,
        help="the matrices to build",
    )
    add(
        "--max-indicators",
        type=_positive,
        default=MAX_INDICATORS,
        help="tokens to keep per tag and kind",
    )
    add(
        "--max-interactions",
        type=int,
        default=MAX_INTERACTIONS,
        help="limit of the interaction cut; 0 for none",
    )
    add("--seed", type=int, default=SEED, help="seed of the interaction cut")
    add(
        "--attracting-only",
        action="store_true",
        help="leave out tokens that avoid a tag",
    )
    add("--drop-placeholders", action="store_true", help="leave out the token None")
    add("--drop-words", nargs="+", default=(), metavar="WORD", help="stop words")

    add = options_of(export)
    add("base", help="base folder")
    add("data_dir", help="folder of tables that has no model yet")
    add(
        "--version",
        type=_positive,
        help="the version to export instead of the current one",
    )

    add = options_of(ask)
    add("base", help="base folder")
    add("texts", nargs="+", help="texts to find hashtags for")
    add("--count", type=_positive, default=TAGS_PER_QUERY, help="hashtags per text")

    add = options_of(serve)
    add("base", help="base folder")
    add(
        "--feed",
        help="folder in which text files land, with one JSON message per line; by default BASE/feed",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '10 seconds', say",
    )
    add(
        "--fresh",
        action="store_true",
        help="start over, with output that replaces the earlier one",
    )
    add("--reports", action="store_true", help="write a readable report per record")
    add(
        "--track",
        nargs="+",
        default=(),
        metavar="TERM",
        help="serve only messages with one of these terms",
    )
    add(
        "--count", type=_positive, default=TAGS_PER_MESSAGE, help="hashtags per message"
    )
    equal = ServingSettings().kind_weights
    add(
        "--weights",
        nargs="+",
        type=_kind_weight,
        default=equal,
        metavar="KIND=X",
        help="kinds to use, with factors",
    )
    add(
        "--skip-used-tags",
        action="store_true",
        help="recommend only hashtags that a message lacks",
    )
    add(
        "--as-in-training",
        action="store_true",
        help="clean texts the way the collector does",
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a positive whole number")
    return int(text)


def _parameter(text: str) -> tuple[str, object]:
    """A value is JSON, an ISO date, an ISO time or else plain text."""
    name, _, value = text.partition("=")
    for parse in (
        json.loads,
        datetime.date.fromisoformat,
        datetime.datetime.fromisoformat,
    ):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _kind_weight(text: str) -> tuple[str, float]:
    kind, _, factor = text.partition("=")
    if kind not in ALL_KINDS:
        raise argparse.ArgumentTypeError(f"the kinds are {', '.join(ALL_KINDS)}")
    return kind, float(factor or 1)
