"""Table-level queries that apply the corpus operators with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.llm import block_search, language, mixing, packing, simhash, token_files
from fairday.llm.boilerplate import drop_boilerplate
from fairday.llm.embedding_dedup import find_near_duplicate_vectors
from fairday.llm.frames import configure_arrow_batch_size
from fairday.llm.main_text import extract_main_text
from fairday.llm.secret_scan import PATTERNS, find_secrets
from fairday.session import new_run_folder
from fairday.sources.tables import table_path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
SEARCH_SCALE = 1024
SEARCH_QUERY_STEP = 100

# DuckDB equivalent of lines_without_boilerplate.
LINES_WITHOUT_BOILERPLATE_SQL = """
WITH site_pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_total
    FROM documents
), lines AS (
    SELECT page, source, site_total, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM site_pages
), counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare,
           count(DISTINCT page) OVER (PARTITION BY source, trim(line, ' ' || chr(9) || chr(13))) AS line_pages
    FROM lines
), judged AS (
    SELECT page, line, line_no, bare <> '' AND line_pages >= 5 AND line_pages / site_total > 0.02 AS dropped
    FROM counted
)
SELECT doc_id, source,
       CASE WHEN site_pages.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') END AS text,
       count(*) FILTER (NOT dropped) AS lines_kept,
       count(*) FILTER (dropped) AS lines_dropped
FROM site_pages LEFT JOIN judged USING (page)
GROUP BY page, doc_id, source, site_pages.text
"""

# DuckDB equivalent of best_inner_products, assuming all vectors have the same dimension.
BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asker.vec_id AS query_id, other.vec_id, list_inner_product(asker.weights, other.weights)::BIGINT AS score
    FROM vectors AS asker JOIN vectors AS other ON asker.vec_id <> other.vec_id
    WHERE asker.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-host boilerplate lines from each document, using ``source`` as the host."""
    return drop_boilerplate(
        _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its component (edges: Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = _read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", held_out)
    identifier = language.train_identifier(documents.filter(~F.col("held_out")))
    predictions = language.identify_languages(documents, identifier)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per fixed pattern, a digest of those spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    documents = _read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, return the top 10 other vectors by quantized inner product."""
    embeddings = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id",
        block_search.quantize(F.col("embedding"), SEARCH_SCALE).alias("weights"),
    )
    index = block_search.build_index(vectors, "vec_id", "weights")
    query_vectors = vectors.filter(F.col("vec_id") % SEARCH_QUERY_STEP == 0)
    return block_search.search_top_k(
        index, query_vectors, "vec_id", "weights", k=10, skip_own_id=True
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's stream offset, token count and checksum."""
    output_dir = new_run_folder(spark, "tokens")
    token_files.write_tokens(
        _read_table(spark, data_dir, "documents", "doc_id", "text"), output_dir
    )
    stored_documents = token_files.read_documents(spark, output_dir)
    return stored_documents.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.explode_pieces(
        packing.pack_documents(
            _read_table(spark, data_dir, "documents", "doc_id", "text")
        )
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    pages = extract_main_text(
        _read_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
