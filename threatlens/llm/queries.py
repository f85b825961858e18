"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder, and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import (bpe, decontamination, encoding, language, mixing, near_duplicates, repeats,
                            token_counts, token_files, top_k, url_rules, vector_codes, warc)
from threatlens.session import run_folder
from threatlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKENIZER_IDS = 50_257
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
URL_RULES = [url_rules.UrlRule("allow", "org"), url_rules.UrlRule("block", "example.org", "/es/"),
             url_rules.UrlRule("block", "example.org", "/en/1"), url_rules.UrlRule("allow", "com", "/fr/"),
             url_rules.UrlRule("block", "com", "/de/")]


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark, in windows of ten words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC bundles and lists the records as read back from them."""
    folder = run_folder(spark, "warc")
    index = warc.write_bundles(read_table(spark, tables_dir, "pages"), folder)
    return (warc.read_records(index, folder)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", top_k.whole_vector(F.col("embedding")).alias("vector"))
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by listed rules, else by rules mined from labelled pages.

    A page is labelled by the document of the same number: bad if of low quality or toxic.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    mined = url_rules.mine_rules(pages.join(labels, "page_id").select("url", "bad"))
    return url_rules.judge_urls(pages, URL_RULES, mined).select("page_id", "host", "path", "rule", "verdict")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents to token files, and a checksum per document from them."""
    folder = run_folder(spark, "token-files")
    index = token_files.write_token_files(read_table(spark, tables_dir, "documents"), encoding.tokenizer_file(TOKENIZER),
                                          folder, vocabulary=TOKENIZER_IDS)
    return token_files.token_digests(index, folder)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the limit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, encoding.tokenizer_file(TOKENIZER))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeats.repeated_passages(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mixture of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    return (mixing.mix_sources(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that three quarters of them may train."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_on_sample(docs.where(~F.coalesce(held_out, F.lit(False))))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as sixteen codes of learnt codebooks, with its error and that of its label."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, books = vector_codes.code_vectors(rows)
    digest = F.sha2(F.lit(books.text() if books else "").cast("binary"), 256)
    return codes.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def encoded_and_decoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as hashes."""
    path = encoding.tokenizer_file(WORD_TOKENIZER)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (bpe.encode_texts(docs, path, decoded=True)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
