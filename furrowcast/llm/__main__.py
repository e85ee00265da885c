"""Filter, deduplicate, mix and tokenise Parquet tables of text."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from furrowcast.cli import build_parser, run_command
from furrowcast.cli.command import Arguments, Commands, add_command
from furrowcast.columns import DEFAULT_SEED
from furrowcast.llm import (
    chat,
    conversation_repair,
    decontamination,
    domains,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    substring_dedup,
    token_shards,
    url_filter,
    whitening,
)
from furrowcast.llm.tokenizing import Tokenizer
from furrowcast.sources.tables import read_input, table_path


def quality_rules(spark: SparkSession, args: Arguments) -> None:
    """Add each document's quality metrics and whether it passes the quality rules."""
    quality.apply_quality_rules(_read_documents(spark, args)).write.parquet(args.output)


def drop_near_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Keep one document from each cluster of near-duplicates."""
    docs_df = _read_documents(spark, args)
    deduped_df = near_duplicates.drop_near_duplicates(
        docs_df, args.shingle_words, args.max_distance
    )
    deduped_df.write.parquet(args.output)


def dedup_lines(spark: SparkSession, args: Arguments) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    settings = line_dedup.LineMatching(
        min_similarity=args.min_similarity, min_chars=args.min_chars
    )
    line_dedup.dedup_lines(_read_documents(spark, args), settings).write.parquet(
        args.output
    )


def dedup_substrings(spark: SparkSession, args: Arguments) -> None:
    """Remove substrings that also occur in a document with a lower ID."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        _read_documents(spark, args), args.min_bytes
    )
    deduped_df.drop("kept_bytes").write.parquet(args.output)


def find_contamination(spark: SparkSession, args: Arguments) -> None:
    """Annotate each document with its benchmark overlaps and the matching items."""
    benchmark_df = read_input(spark, args.benchmark, "benchmark", ["item_id", "text"])
    docs_df = _read_documents(spark, args)
    annotated_df = decontamination.find_contamination(
        docs_df, benchmark_df, args.window_words
    )
    annotated_df.write.parquet(args.output)


def scan_secrets(spark: SparkSession, args: Arguments) -> None:
    """List candidate secrets for labelling, or classify them if labelled findings are given."""
    docs_df = _read_documents(spark, args)
    if not args.findings:
        secret_scan.find_candidates(docs_df, args.path_column).write.parquet(
            args.output
        )
        return
    findings_df = read_input(
        spark, args.findings, "table of findings", ["candidate", "is_secret"]
    )
    model = secret_scan.train_secret_model(findings_df)
    secret_scan.scan_secrets(docs_df, model, args.path_column).write.parquet(
        args.output
    )


def filter_urls(spark: SparkSession, args: Arguments) -> None:
    """Add a verdict to each page, using site rules and rules mined from labelled URLs."""
    pages_df = read_input(spark, args.input, "table of pages", ["page_id", "url"])
    rules_df = read_input(
        spark, args.site_rules, "table of site rules", ["host", "path", "verdict"]
    )
    labels_df = read_input(
        spark, args.labels, "table of labelled URLs", ["url", "unwanted"]
    )
    mined_rules = url_filter.mine_url_rules(labels_df)
    url_filter.filter_urls(pages_df, rules_df, mined_rules).write.parquet(args.output)


def mix(spark: SparkSession, args: Arguments) -> None:
    """Upsample or downsample documents to match the target weights of the labelled domains."""
    docs_df = _read_documents(spark, args)
    weights = {name: float(weight) for name, weight in args.weight}
    labels_df = read_input(spark, args.labels, "table of labels", ["doc_id", "domain"])
    classifier = domains.fit_domain_classifier(docs_df, labels_df, [*weights])
    settings = mixing.MixSettings(
        args.budget, args.max_rate, strict=not args.allow_miss
    )
    rates_df = mixing.mixing_rates(docs_df, classifier, weights, settings)
    mixing.repeat_rows(rates_df).write.parquet(args.output)


def format_chats(spark: SparkSession, args: Arguments) -> None:
    """Render each conversation once per speaker, with loss masks."""
    columns = ["conv_id", "turn", args.speaker_column, "text"]
    turns_df = read_input(spark, args.input, "table of turns", columns)
    chat.rotate_perspectives(turns_df, args.speaker_column).write.parquet(args.output)


def repair_chats(spark: SparkSession, args: Arguments) -> None:
    """Make user and assistant alternate at minimum edit cost; report issues per conversation."""
    turns_df = read_input(
        spark, args.input, "table of turns", ["conv_id", "turn", "role", "text"]
    )
    costs = conversation_repair.EditCosts(
        args.rerole_cost, args.delete_cost, args.insert_cost, args.truncated_cost
    )
    repair = conversation_repair.repair_conversations(turns_df, costs)
    repair.messages().write.parquet(table_path(args.output, "messages"))
    repair.report().write.parquet(table_path(args.output, "report"))


def fingerprint(spark: SparkSession, args: Arguments) -> None:
    """Add each document's Order MinHash fingerprint."""
    sketch = fingerprints.OrderMinHash(args.kmer_chars, args.tuple_size, args.hashes)
    fingerprints.fingerprint_documents(
        _read_documents(spark, args), sketch
    ).write.parquet(args.output)


def fit_whitening(spark: SparkSession, args: Arguments) -> None:
    """Fit and save a whitening transform, optionally extending an earlier fit."""
    vectors_df = read_input(spark, args.input, "table of vectors", [args.column])
    scatter = whitening.compute_scatter(vectors_df, args.column)
    if args.extend:
        scatter = whitening.Scatter.load(
            spark, table_path(args.extend, "scatter")
        ).merged(scatter)
    model = whitening.whitening_from_scatter(scatter, args.components)
    scatter.save(spark, table_path(args.output, "scatter"))
    model.save(spark, table_path(args.output, "whitening"))


def whiten(spark: SparkSession, args: Arguments) -> None:
    """Add each vector's principal components, scaled to unit variance."""
    vectors_df = read_input(spark, args.input, "table of vectors", [args.column])
    if args.fit:
        model = whitening.Whitening.load(spark, table_path(args.fit, "whitening"))
    else:
        model = whitening.fit_whitening(vectors_df, args.components, args.column)
    whitening.whiten(vectors_df, model, args.column).write.parquet(args.output)


def write_shards(spark: SparkSession, args: Arguments) -> None:
    """Write the documents as binary token shards in training order."""
    docs_df = _read_documents(spark, args)
    tokenizer = Tokenizer.from_file(args.vocabulary)
    token_shards.write_token_shards(
        docs_df, tokenizer, args.output, args.sequence_length, key=args.key
    )


def register(commands: Commands) -> None:
    """Register this module's subcommands."""

    def add_subcommand(
        handler: Callable[[SparkSession, Arguments], None],
    ) -> argparse.ArgumentParser:
        parser = add_command(commands, handler)
        parser.add_argument(
            "--input", required=True, help="the Parquet table to work on"
        )
        return parser

    add_subcommand(quality_rules)
    parser = add_subcommand(drop_near_duplicates)
    parser.add_argument(
        "--shingle-words", type=int, default=near_duplicates.SHINGLE_WORDS
    )
    parser.add_argument(
        "--max-distance", type=int, default=near_duplicates.MAX_DISTANCE
    )
    parser, defaults = add_subcommand(dedup_lines), line_dedup.LineMatching()
    parser.add_argument("--min-similarity", type=float, default=defaults.min_similarity)
    parser.add_argument("--min-chars", type=int, default=defaults.min_chars)
    parser = add_subcommand(dedup_substrings)
    parser.add_argument("--min-bytes", type=int, default=substring_dedup.MIN_LENGTH)
    parser = add_subcommand(find_contamination)
    parser.add_argument("--benchmark", required=True, help="table of item_id and text")
    parser.add_argument(
        "--window-words", type=int, default=decontamination.WINDOW_WORDS
    )
    parser = add_subcommand(scan_secrets)
    parser.add_argument(
        "--findings", help="earlier candidates with a boolean is_secret"
    )
    parser.add_argument("--path-column", default="source")
    parser = add_subcommand(filter_urls)
    parser.add_argument(
        "--site-rules", required=True, help="table of host, path and verdict"
    )
    parser.add_argument("--labels", required=True, help="table of url and unwanted")
    parser = add_subcommand(mix)
    parser.add_argument("--labels", required=True, help="table of doc_id and domain")
    parser.add_argument(
        "--weight", required=True, nargs=2, action="append", metavar=("NAME", "W")
    )
    parser.add_argument("--budget", type=float, default=mixing.MixSettings.budget)
    parser.add_argument("--max-rate", type=float, default=mixing.MixSettings.max_rate)
    parser.add_argument(
        "--allow-miss", action="store_true", help="accept the closest mix"
    )
    add_subcommand(format_chats).add_argument("--speaker-column", default="role")
    parser = add_subcommand(repair_chats)
    for name, cost in asdict(conversation_repair.EditCosts()).items():
        parser.add_argument(f"--{name}-cost", type=int, default=cost)
    parser, sketch = add_subcommand(fingerprint), fingerprints.OrderMinHash()
    parser.add_argument("--kmer-chars", type=int, default=sketch.kmer_chars)
    parser.add_argument("--tuple-size", type=int, default=sketch.tuple_size)
    parser.add_argument("--hashes", type=int, default=sketch.n_hashes)
    fit_parser = add_subcommand(fit_whitening)
    whiten_parser = add_subcommand(whiten)
    fit_parser.add_argument(
        "--extend", metavar="FIT", help="output folder of an earlier fit"
    )
    fit_group = whiten_parser.add_mutually_exclusive_group()
    fit_group.add_argument(
        "--fit", help="output folder of fit-whitening (default: fit the input)"
    )
    for parser, group in [(fit_parser, fit_parser), (whiten_parser, fit_group)]:
        parser.add_argument("--column", default="embedding")
        group.add_argument(
            "--components", type=int, help="how many to keep (default: all)"
        )
    parser = add_subcommand(write_shards)
    parser.add_argument(
        "--vocabulary", required=True, help="a .tiktoken, .json or .model file"
    )
    parser.add_argument(
        "--sequence-length", type=int, default=token_shards.SEQUENCE_LENGTH
    )
    parser.add_argument("--key", default=DEFAULT_SEED, help="decides the order")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    run_command(build_parser([register], "furrowcast.llm", __doc__), argv)


def _read_documents(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_input(spark, args.input, "table of documents", ["doc_id", "text"])


if __name__ == "__main__":
    main()
