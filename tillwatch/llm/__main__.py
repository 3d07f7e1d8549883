"""Command-line interface for the corpus operators: ``python -m tillwatch.llm <command>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.llm.contamination import drop_contaminated
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.exact_copies import drop_exact_copies
from tillwatch.llm.licenses import find_notices
from tillwatch.llm.near_copies import drop_near_copies
from tillwatch.llm.packing import SEQUENCE_TOKENS, pack_sequences
from tillwatch.llm.personal_data import mask_personal_data
from tillwatch.llm.quality import drop_low_quality, train_quality_model, trusted_ids
from tillwatch.llm.repeated_passages import MIN_BYTES, remove_repeats
from tillwatch.llm.shards import MAX_SHARD_BYTES, write_shards
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.tokenizer import ByteBpe
from tillwatch.session import build_session


def _table(docs: DataFrame, args: argparse.Namespace, name: str) -> DataFrame:
    return read_corpus_table(docs.sparkSession, args.data, name)


def _filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    trusted_doc_ids = trusted_ids(_table(docs, args, "labels"))
    return drop_low_quality(docs, train_quality_model(docs, trusted_doc_ids))


TABLE_COMMANDS: dict[str, Callable[[DataFrame, argparse.Namespace], DataFrame]] = {
    "count-tokens": lambda docs, args: count_tokens(docs, ByteBpe(args.tokenizer)),
    "decontaminate": lambda docs, args: drop_contaminated(
        docs, _table(docs, args, "benchmark")
    ),
    "drop-exact-copies": lambda docs, _: drop_exact_copies(docs),
    "drop-near-copies": lambda docs, _: drop_near_copies(docs),
    "filter-quality": _filter_quality,
    "find-licenses": lambda docs, _: find_notices(docs),
    "mask-personal-data": lambda docs, _: mask_personal_data(docs),
    "pack": lambda docs, args: pack_sequences(
        docs, ByteBpe(args.tokenizer), args.sequence_tokens
    ),
    "remove-repeats": lambda docs, args: remove_repeats(docs, args.repeat_bytes),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch.llm")
    parser.add_argument("command", choices=[*TABLE_COMMANDS, "shard"])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--tokenizer", help="JSON file of a byte-level BPE tokenizer")
    add_int_option = partial(parser.add_argument, type=int, metavar="N")
    add_int_option(
        "--sequence-tokens", default=SEQUENCE_TOKENS, help="length of a packed sequence"
    )
    add_int_option(
        "--repeat-bytes",
        default=MIN_BYTES,
        help="shortest passage that counts as a repeat",
    )
    add_int_option(
        "--shard-bytes", default=MAX_SHARD_BYTES, help="most bytes of text in a shard"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    docs = read_corpus_table(build_session(f"tillwatch {args.command}"), args.data)
    if args.command == "shard":
        write_shards(docs, args.out, args.shard_bytes)
    else:
        TABLE_COMMANDS[args.command](docs, args).write.parquet(args.out)


if __name__ == "__main__":
    main()
