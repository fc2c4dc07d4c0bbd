"""Helpers for declaring CLI commands and their shared arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape import defaults
from moodtape.models.sentiment import learned_scorer
from moodtape.models.text_classifier import TextClassifier
from moodtape.models.transformer import transformer_scorer
from moodtape.operators.scoring import lexicon_scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.tables import default_coins

Argument = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    run: Callable[[SparkSession, Namespace], None]
    arguments: Sequence[Argument]
    needs_spark: bool

    @property
    def name(self) -> str:
        return self.run.__name__.strip("_").replace("_", "-")

    @property
    def purpose(self) -> str:
        return self.run.__doc__


def command(
    *arguments: Argument, needs_spark: bool = True
) -> Callable[[Callable], Command]:
    return lambda handler: Command(handler, arguments, needs_spark)


def argument(name: str, help_text: str, **kwargs) -> Argument:
    if "default" in kwargs:
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def time_argument(name: str, help_text: str, **kwargs) -> Argument:
    return argument(name, help_text, type=datetime.fromisoformat, **kwargs)


POSTS = argument("posts", "table of landed posts")
TICKS = argument("ticks", "table of landed prices")
STORE = argument("store", "snapshot store, or a plain table of snapshots")
LANDING_ROOT = argument("landing_root", "folder of the landing zone")
OUTPUT_ROOT = argument("output_root", "folder in which the job keeps its tables")
COINS = argument("--coins", "table of tracked coins; without it, five major ones")
CURRENCY = argument("--currency", "which quote to take", default=defaults.CURRENCY)


def rule_options(parser: ArgumentParser) -> None:
    """Add the options that configure post tagging and scoring."""
    COINS(parser)
    scorer_group = parser.add_mutually_exclusive_group(required=True)
    scorer_group.add_argument("--lexicon", help="score with this table of word weights")
    scorer_group.add_argument("--model", help="score with a model that 'train' saved")
    scorer_group.add_argument(
        "--transformer", help="score with the ONNX model in this folder"
    )
    parser.add_argument(
        "--whole-text", action="store_true", help="score beyond 512 characters"
    )


def load_coins(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.coins) if args.coins else default_coins(spark)


def build_tagger_and_scorer(spark: SparkSession, args: Namespace) -> dict:
    """Build the ``tagger`` and ``scorer`` keyword arguments from the parsed ``rule_options``."""
    max_chars = None if args.whole_text else defaults.MAX_SCORED_CHARS
    if args.lexicon:
        scorer = lexicon_scorer(spark.read.parquet(args.lexicon), max_chars=max_chars)
    elif args.model:
        scorer = learned_scorer(TextClassifier.load(args.model), max_chars)
    else:
        scorer = transformer_scorer(spark, args.transformer, max_chars=max_chars)
    return {"tagger": CoinTagger(load_coins(spark, args)), "scorer": scorer}
