"""Predefined jobs that apply each corpus operator to an entire stored table.

A data directory contains ``documents`` (doc_id, text, lang, ...), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. The jobs return audit
tables, with digests in place of the texts and ids that the underlying operators produce.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    xxhash64,
)

from marketgraph.llm import (
    exact_duplicates,
    languages,
    license_notices,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    personal_data_examples,
    repeated_spans,
    sentence_pieces,
    vector_search,
    warc,
)
from marketgraph.sources.tables import get_table_location
from marketgraph.storage.scratch import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

_QUERY_EVERY = 50
_NEIGHBOURS = 5


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read all columns of a stored Parquet table."""
    return spark.read.parquet(get_table_location(spark, data_dir, name).path)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece and return digests of both outputs."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode(
        read(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(_join_with_commas(col("ids"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        xxhash64("offsets").alias("offsets_xxhash64"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confirmed license families and notice counts for each document."""
    model = licenses.train(license_notices.generate_training_examples(spark))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    unknown = F.filter(
        "notices", lambda notice: notice["family"] == license_notices.UNKNOWN
    )
    return licenses.scan(read(spark, data_dir), model).select(
        "doc_id",
        _join_with_commas(array_sort(array_distinct(confirmed["family"]))).alias(
            "licenses"
        ),
        size("notices").cast("long").alias("n_notices"),
        size(confirmed).cast("long").alias("n_confirmed"),
        size(unknown).cast("long").alias("n_unknown"),
        array_max("notices.probability").alias("probability"),
        _format_spans(col("notices"), "family").alias("spans"),
    )


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to 4,096-token sequences, with a CRC-32 of each chunk's token ids."""
    chunks_df = packing.tokenize_and_chunk(
        docs_df, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(read(spark, data_dir), tokenizer_dir)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicates.find_duplicate_clusters(read(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarize the records."""
    chunks_df = warc.build_page_chunks(read(spark, data_dir, "pages"))
    warc_files = warc.write_archives(
        chunks_df, resolve_output_folder(spark, output_dir)
    )
    return warc.summarize_records(warc.read_chunks(warc_files, with_data=False)).drop(
        "record_id"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates.find_duplicate_groups(read(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by inner product for every 50th embedding, excluding self-matches."""
    vectors_df = vector_search.quantize(read(spark, data_dir, "embeddings"))
    queries_df = vectors_df.filter(col("vec_id") % _QUERY_EVERY == 0)
    return vector_search.find_top_k_matches(queries_df, vectors_df, _NEIGHBOURS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern matches."""
    tagger = personal_data.train(personal_data_examples.starter_examples(spark))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = personal_data.PATTERN_KINDS
    return personal_data.find(read(spark, data_dir), tagger).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _sha256(_format_spans(filter_spans(*pattern_kinds), "kind")).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize what remains."""
    return repeated_spans.remove_repeated_spans(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with 25 percent of documents held out, then predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = read(spark, data_dir).withColumn("held_out", is_held_out)
    model = languages.train(docs_df.filter(~col("held_out")))
    return languages.identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", size("segments").alias("n_segments")
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _join_with_commas(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")


def _format_spans(spans: Column, label_field: str) -> Column:
    return _join_with_commas(
        transform(spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"]))
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), typed AS (
    SELECT *, strlen(payload) >= 100 AND page_id > first_id AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM typed
"""

EXACT_COPY_GROUPS_SQL = r"""
WITH stripped AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       keep_id = doc_id AS kept, sha256(content) AS text_sha256
FROM stripped
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
