"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.llm.decontamination import flag_contamination
from deskmart.llm.embedding_dedup import embedding_components
from deskmart.llm.html_extraction import extract_main_text
from deskmart.llm.language_id import identify_languages, train_dictionaries
from deskmart.llm.line_dedup import drop_boilerplate_lines
from deskmart.llm.packing import tokenize_into_pieces, pack_pieces
from deskmart.llm.sharding import shuffle_into_shards
from deskmart.llm.simhash import simhash_components
from deskmart.llm.token_counts import count_tokens
from deskmart.llm.url_filter import Rule, filter_urls, matching_rule, url_host, url_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
SHARDS = 24
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# URL keywords that suggest gambling, pornography, drug sales or advertising.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

_RECORD_HEADER_BYTES = 8

# DuckDB SQL reference implementations of two of the queries. The tests compare the Spark results against them.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
with lines as (
    select *, trim(line, ' ' || chr(9) || chr(13)) as content
    from (
        select doc_id, source, unnest(parts) as line, generate_subscripts(parts, 1) as place
        from (select *, string_split(text, chr(10)) as parts from documents)
    )
),
boilerplate as (
    select source, content, true as dropped
    from lines join (select source, count(*) as pages from documents group by 1) using (source)
    where content <> ''
    group by source, content, pages
    having count(distinct doc_id) >= 3 and count(distinct doc_id) / pages > 0.02
),
cleaned as (
    select
        doc_id, coalesce(string_agg(line, chr(10) order by place) filter (dropped is null), '') as text,
        count(*) as n_lines, count(dropped) as n_dropped
    from lines left join boilerplate using (source, content) group by 1
)
select doc_id, source, cleaned.text, coalesce(n_lines, 0) as n_lines, coalesce(n_dropped, 0) as n_dropped
from documents left join cleaned using (doc_id)
"""
URL_RULE_VERDICTS_SQL = f"""
with parts as (
    select
        page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), '{ascii_uppercase}', '{ascii_lowercase}')
            as host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path
    from pages
),
rules(verdict, domain, opening) as (values {", ".join(str(tuple(rule)) for rule in URL_RULES)})
select distinct on (page_id) page_id, host, path, domain || opening as rule, verdict
from parts left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, opening)
order by page_id, length(rule) desc
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `corpus_dir`."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def documents_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    cleaned = drop_boilerplate_lines(read_table(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from dictionary training."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_dictionaries(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = flag_contamination(
        *(read_table(spark, corpus_dir, name) for name in ("documents", "benchmark"))
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "coverage", "n_swapped")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted.select(
        "page_id", "url", "text", n_chars.alias("n_chars"), "n_repeated_words"
    )


def document_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context window."""
    docs = read_table(spark, corpus_dir, "documents")
    return count_tokens(
        docs, vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def embedding_near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return embedding_components(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shuffle the documents into shards balanced by row count and return the manifest."""
    sharded = shuffle_into_shards(
        read_table(spark, corpus_dir, "documents"), SHARDS, key_cols=["doc_id"]
    )
    return sharded.select(
        "doc_id",
        (_text_bytes() + _RECORD_HEADER_BYTES).alias("size"),
        _crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The pages have no manual labels, so URL templates are learned from weak labels: the matching rule's verdict, or
    else whether the URL contains a suspect word. An isolated keyword match does not block a URL, but a template with
    a high match rate does.
    """
    url = F.col("url")
    blocked_by_rule = (
        matching_rule(url_host(url), url_path(url), URL_RULES).verdict == "block"
    )
    is_suspect = F.lower(url).rlike(f"(?<![a-z])({'|'.join(SUSPECT_WORDS)})(?![a-z])")
    pages = read_table(spark, corpus_dir, "pages").withColumn(
        "is_bad", F.coalesce(blocked_by_rule, is_suspect)
    )
    return filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def packed_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return the manifest, with a checksum of each piece's token ids."""
    docs = read_table(spark, corpus_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def document_near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_table(spark, corpus_dir, "documents")
    return simhash_components(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _crc32(text: Column) -> Column:
    return F.crc32(text.cast("binary"))
