"""Queries that run each operator on a full table in a corpus folder, using production settings."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit, posexplode

from fieldtally.llm.corpus import MIX, SIMHASH, URL_FILTER, Corpus, load_tokenizer
from fieldtally.llm.embedding_dedup import group_similar_embeddings
from fieldtally.llm.language_model import train_and_score
from fieldtally.llm.pieces import encode_texts
from fieldtally.llm.pivot_clustering import cluster_vectors
from fieldtally.llm.sharding import assign_shards
from fieldtally.llm.simhash import group_by_simhash
from fieldtally.llm.token_shards import write_token_shards
from fieldtally.llm.warc import read_warc, resolve_revisits, write_warc
from fieldtally.llm.whitening import whiten
from fieldtally.workspace import new_temp_path

# DuckDB SQL equivalent of `warc_round_trip`. Five hex digits map to four base32 digits.
WARC_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
        FROM pages
    )
    SELECT page_id,
           strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + (('0x' || substr(digest, 1 + 5 * (n // 4), 5))::BIGINT >> (15 - 5 * (n % 4))) % 32
               ] FOR n IN range(32)
           ], '') AS payload_digest,
           IF(page_id = response_id, 'response', 'revisit') AS record_type,
           nullif(response_id, page_id) AS refers_to
    FROM payloads
"""

# The count-based columns of `language_model_scores`. The CRC-32 is computed bit by bit.
UNIGRAM_SCORES_SQL = r"""
    WITH texts AS (
        SELECT doc_id,
               xor(4294967295, list_reduce(
                   flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
                            FOR digit IN string_split(doc_id::VARCHAR, '')]),
                   lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
               )) % 10 = 0 AS held_out,
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ), tokens AS (
        SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
        FROM texts
    ), counts AS (
        SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""

# The integer columns of `whitened_embeddings`, with one row per vector.
DEVIATIONS_SQL = """
    WITH points AS (
        SELECT vec_id, [floor(256 * c::DOUBLE)::BIGINT FOR c IN embedding] AS point
        FROM embeddings
        WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
    ), sums AS (
        SELECT place, sum(x) AS total, count(*) AS n
        FROM (SELECT DISTINCT point FROM points), unnest(point) WITH ORDINALITY AS entries(x, place)
        GROUP BY place
    )
    SELECT vec_id, n, sum((n * point[place] - total) * (n * point[place] - total))::BIGINT AS deviation
    FROM points, sums
    GROUP BY ALL
"""

# SQL equivalent of `embedding_clusters`. Each recursive step assigns all points and updates the centroids.
CLUSTER_MEMBERS_SQL = """
    WITH RECURSIVE points AS (
        SELECT vec_id, [floor(64 * c::DOUBLE)::BIGINT FOR c IN embedding] AS point
        FROM embeddings
        WHERE len(embedding) = 64 AND len([c FOR c IN embedding IF isfinite(c)]) = 64
    ), centroids AS (
        SELECT 0 AS moves, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, point AS centre
        FROM points
        QUALIFY cluster < 16
        UNION ALL (
            WITH nearest AS (
                SELECT point, arg_min(cluster, (round(list_distance(point, centre) ^ 2), cluster)) AS cluster
                FROM points, centroids
                GROUP BY vec_id, point
            ), means AS (
                SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
                FROM nearest, unnest(point) WITH ORDINALITY AS entries(x, place)
                GROUP BY ALL
            )
            SELECT moves + 1, cluster, IF(count(mean) > 0, list(mean ORDER BY place), centre)
            FROM centroids LEFT JOIN means USING (cluster)
            WHERE moves < 3
            GROUP BY moves, cluster, centre
        )
    ), members AS (
        SELECT vec_id, cluster, centre, round(list_distance(point, centre) ^ 2)::BIGINT AS distance
        FROM points, centroids
        WHERE moves = 3
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
    )
    SELECT vec_id, cluster::INTEGER AS cluster, distance,
           sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
           sum(distance) OVER ()::BIGINT AS inertia,
           sha256(array_to_string(centre, ',')) AS centroid_sha256
    FROM members
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix samples from each document, including repeats."""
    plan = MIX.plan(Corpus(spark, folder).table("documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality, given its text and site."""
    corpus = Corpus(spark, folder)
    return corpus.quality_ratings(corpus.table("documents")).drop("row_key")


def training_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents to ``output`` as shuffled token sequences, then read back and summarise each."""
    docs = Corpus(spark, folder).table("documents")
    output = output or new_temp_path(spark, "shards")
    sequences = write_token_shards(
        docs, load_tokenizer(tokenizer), output, key="epoch-0"
    ).read(spark)
    return sequences.selectExpr(
        "* EXCEPT (token_ids)", "xxhash64(token_ids) AS token_hash"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches and duplicate group within its label, at cosine similarity >= 0.98."""
    return group_similar_embeddings(
        Corpus(spark, folder).table("embeddings"), min_cosine=0.98
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(Corpus(spark, folder).table("documents"), **SIMHASH)
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, similarity to the trusted documents and filter decision."""
    corpus = Corpus(spark, folder)
    docs = corpus.table("documents").select("doc_id", "text")
    return corpus.quality_rules(docs).judge(docs).drop("text")


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to ``output`` as WARC files, then read back each record's metadata."""
    output = output or new_temp_path(spark, "archives")
    write_warc(Corpus(spark, folder).table("pages"), output, min_revisit_bytes=0)
    records = resolve_revisits(read_warc(spark, output))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_encoding(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = Corpus(spark, folder).table("documents").select("doc_id", "text")
    return encode_texts(docs, load_tokenizer(tokenizer), verify=True)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the matching rule or template."""
    corpus = Corpus(spark, folder)
    templates = URL_FILTER.learn(corpus.labelled_pages())
    return URL_FILTER.judge(corpus.table("pages").select("page_id", "url"), templates)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards.

    The sharding strategy (``law``) is to balance bytes. Changing the shard count requires
    repacking, so ``grown_shard`` is always null.
    """
    assignment = assign_shards(Corpus(spark, folder).table("documents"), n_shards=24)
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assignment.selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs, "n_tokens"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a recurrent language model trained on 90% of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    _, scores = train_and_score(Corpus(spark, folder).table("documents"), held_out)
    return scores


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's top four whitened principal components, one per row, with fit metrics."""
    result = whiten(
        Corpus(spark, folder).table("embeddings"), n_components=4, scale=256
    )
    model = result.whitening
    with_deviation = result.rows(model.deviation(col("point")).alias("deviation"))
    explained_variance = posexplode(lit(model.explained.tolist()).cast("array<double>"))
    return with_deviation.select(
        "*", explained_variance.alias("place", "explained")
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        lit(model.weight).cast("long").alias("n"),
        "deviation",
        expr("whitened[place] AS whitened"),
        "explained",
        lit(result.identity_error()).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to one of 16 clusters, and report inertia and a digest of its centroid."""
    vectors = Corpus(spark, folder).table("embeddings")
    clustering = cluster_vectors(
        vectors, dimension=64, n_clusters=16, n_rounds=3, scale=64, seed=1
    )
    inertias = clustering.inertias()
    total_inertia = None if None in inertias else sum(inertias)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]

    def lookup_by_cluster(values: list) -> Column:
        string_values = [None if value is None else str(value) for value in values]
        return get(lit(string_values).cast("array<string>"), "cluster")

    return clustering.members.select(
        "vec_id",
        "cluster",
        "distance",
        lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        lookup_by_cluster([total_inertia] * len(inertias))
        .try_cast("long")
        .alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
        "n_compared",
    )
