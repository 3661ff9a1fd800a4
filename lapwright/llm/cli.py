"""Apply one corpus operator to a Parquet table of documents, and write its texts, spans or ids to a new folder."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Sequence
from dataclasses import asdict, fields
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from lapwright.llm.bpe import encode_texts, parse_ranks
from lapwright.llm.fingerprints import LANES, with_fingerprints
from lapwright.llm.near_dedup import Similarity, drop_near_duplicates
from lapwright.llm.packing import (
    Evolution,
    pack_pieces,
    build_packed_sequences,
    tokenize_into_pieces,
)
from lapwright.llm.pii import find_pii, redact_pii
from lapwright.llm.pretokens import ByteLevelTokenizer
from lapwright.llm.queries import END_ID, SEQUENCE_LENGTH
from lapwright.llm.repetition import QualityRules, evaluate_quality
from lapwright.llm.secret_scan import find_secrets, redact_secrets
from lapwright.llm.substring_dedup import remove_repeated_words
from lapwright.llm.suffix_dedup import remove_repeated_bytes
from lapwright.llm.token_counts import count_tokens
from lapwright.session import build_session, work_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. An output folder that exists is an error, and is left as it is."""
    args = _build_parser().parse_args(argv)
    docs = (spark or build_session()).read.parquet(args.documents)
    written = Observation()
    with work_scope():
        args.command(docs, args).observe(
            written, count("*").alias("rows")
        ).write.parquet(args.output)
    print(f"Wrote {written.get['rows']} rows to {args.output}")


def _judge_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Add measures of repetition, and the verdict `kept`."""
    return evaluate_quality(docs, _build_config(QualityRules, args))


def _drop_near_copies(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_duplicates(docs, _build_config(Similarity, args))


def _cut_repeated_bytes(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace each text by `kept_bytes`, which lacks the strings that also start earlier."""
    return remove_repeated_bytes(docs, args.min_length).drop("text")


def _cut_repeated_words(docs: DataFrame, args: Arguments) -> DataFrame:
    """Cut from each text the runs of words that also start earlier."""
    return (
        remove_repeated_words(docs, args.min_words)
        .withColumn("text", col("kept_text"))
        .drop("kept_text")
    )


def _find_pii(docs: DataFrame, args: Arguments) -> DataFrame:
    """Add the spans of personal data."""
    return find_pii(docs, min_score=args.min_score)


def _redact_pii(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace personal data by marks such as [EMAIL]."""
    return redact_pii(docs, min_score=args.min_score)


def _find_secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """Add the spans of credentials and random keys."""
    return find_secrets(docs, args.min_length, args.false_discovery_rate)


def _redact_secrets(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace credentials and random keys by marks such as [ACCESS]."""
    return redact_secrets(docs, args.min_length, args.false_discovery_rate)


def _fingerprint(docs: DataFrame, args: Arguments) -> DataFrame:
    """List each document's fingerprint."""
    return with_fingerprints(docs, args.lanes).select("doc_id", "fingerprint")


def _count_tokens(docs: DataFrame, args: Arguments) -> DataFrame:
    """List each document's bytes and tokens, by a byte-level .json vocabulary."""
    return count_tokens(docs, ByteLevelTokenizer(args.vocabulary.read_bytes()))


def _encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace each text by its token ids, by a .tiktoken vocabulary."""
    return encode_texts(docs, parse_ranks(args.vocabulary.read_bytes())).drop("text")


def _pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Make training sequences of token ids, by a byte-level .json vocabulary."""
    pieces = tokenize_into_pieces(
        docs,
        ByteLevelTokenizer(args.vocabulary.read_bytes()),
        args.end_id,
        args.max_length,
    )
    return build_packed_sequences(
        pack_pieces(pieces, args.max_length, _build_config(Evolution, args))
    )


def _build_config(kind: type, args: Arguments):
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _build_parser() -> ArgumentParser:
    tokenizing = ArgumentParser(add_help=False)
    tokenizing.add_argument(
        "--vocabulary", type=Path, required=True, help="a local file"
    )

    parser = ArgumentParser(prog="lapwright.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function, *parents: ArgumentParser, **defaults: float) -> None:
        name = function.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, parents=parents, help=function.__doc__, description=function.__doc__
        )
        sub.formatter_class = ArgumentDefaultsHelpFormatter
        sub.set_defaults(command=function)
        sub.add_argument(
            "documents", help="a Parquet file or folder with doc_id and text"
        )
        sub.add_argument("output", help="a new folder for the result")
        for option, default in defaults.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(default),
                default=default,
                help="a number",
            )

    command(_judge_quality, **asdict(QualityRules()))
    command(_drop_near_copies, **asdict(Similarity()))
    command(_cut_repeated_bytes, min_length=100)
    command(_cut_repeated_words, min_words=20)
    for scan in (_find_pii, _redact_pii):
        command(scan, min_score=0.5)
    for scan in (_find_secrets, _redact_secrets):
        command(scan, min_length=20, false_discovery_rate=0.05)
    command(_fingerprint, lanes=LANES)
    command(_count_tokens, tokenizing)
    command(_encode, tokenizing)
    command(
        _pack,
        tokenizing,
        end_id=END_ID,
        max_length=SEQUENCE_LENGTH,
        **asdict(Evolution()),
    )
    return parser
