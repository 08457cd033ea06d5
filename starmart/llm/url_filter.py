"""URL filtering with allow and block rules, looked up in a memory-mapped sorted array of digests.

Spark sorts the rules by the 64-bit xxhash of host and path. Each executor memory-maps that array
from local disk, so a rule list of any size uses no heap and is shared by all its Python workers.
Pages are never shuffled: each page's few candidate keys are looked up by binary search, and every
hit is compared with the stored rule to guard against hash collisions.
"""

import os
import string
import uuid
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.support.arrays import to_struct_array, enumerate_runs
from starmart.llm.support.batches import apply_batch_udf
from starmart.session import observe_metrics, new_scratch_path
from starmart.sources.files import Folder

ALLOW, BLOCK = "allow", "block"
RULES_PER_SHARD = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEST_RULE_SCHEMA = "rule string, blocks boolean"


@dataclass(frozen=True)
class RuleIndex:
    """Rules sharded by digest range, with their distinct host label counts and path lengths."""

    shards: tuple[str, ...]
    label_counts: tuple[int, ...]
    path_lengths: tuple[int, ...]
    digest_bits: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        digest_bits: int = 64,
        rules_per_shard: int = RULES_PER_SHARD,
    ) -> Self:
        """Index ``rules`` (host, path, verdict) in shared storage and distribute to the executors.

        A null or empty path matches every page of the host; other paths get a leading slash if it
        is missing. If a rule is listed as both allow and block, block takes precedence. Rules
        without a plain host name, or with a verdict other than allow or block, are dropped.
        """
        spark = rules.sparkSession
        host = _lower_ascii(F.col("host"))
        path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
        distinct_rules = (
            rules.where(host.rlike(r"\A[^/]+\z") & F.col("verdict").isin(ALLOW, BLOCK))
            .groupBy(host.alias("host"), path.alias("path"))
            .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
            .withColumn("rule", F.concat("host", "path"))
            .withColumn("digest", _digest(F.col("rule"), digest_bits))
        )
        sorted_rules, observation = observe_metrics(
            distinct_rules.orderBy("digest"),
            labels=F.collect_set(F.size(F.split("host", r"\."))),
            lengths=F.collect_set(F.length("path")),
        )
        folder = Folder(spark, new_scratch_path(spark, "url-rules"))
        writer = sorted_rules.select("digest", "rule", "blocks").write
        writer.option("maxRecordsPerFile", rules_per_shard).parquet(folder.path)
        shards = tuple(name for name in folder.names() if name.endswith(".parquet"))
        for name in shards:
            spark.sparkContext.addFile(folder.url(name))
        label_counts, path_lengths = (
            tuple(sorted(observation.get[name])) for name in ("labels", "lengths")
        )
        return cls(shards, label_counts[::-1], path_lengths, digest_bits)

    def with_best_rule(self, urls: DataFrame) -> DataFrame:
        """Add the longest ``rule`` matching ``host`` and ``path``, and its ``blocks`` flag."""
        label_counts, path_lengths = (
            F.lit(list(values)).cast("array<int>")
            for values in (self.label_counts, self.path_lengths)
        )
        path_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))

        def build_candidate_keys(label_count: Column) -> Column:
            domain = F.call_function(
                "substring_index", F.col("host"), F.lit("."), -label_count
            )
            return F.transform(
                path_lengths, lambda length: F.concat(domain, F.left("path", length))
            )

        find_rule = partial(_find_longest_matching_rule, shards=self.shards)
        return (
            urls.withColumn(
                "keys", F.flatten(F.transform(label_counts, build_candidate_keys))
            )
            .withColumn("keys", F.transform("keys", self._with_digest))
            .withColumn(
                "best",
                apply_batch_udf(
                    find_rule, _BEST_RULE_SCHEMA, "keys.key", "keys.digest"
                ),
            )
            .select(*urls.columns, "best.*")
        )

    def _with_digest(self, key: Column) -> Column:
        return F.struct(key.alias("key"), _digest(key, self.digest_bits))


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Return each page's id with the host, path, matching rule and verdict for its ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule wins, with ties broken by the longer host. If no rule matches, the verdict is ``default``.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        id_column,
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    verdict = (
        F.when(F.col("blocks"), BLOCK).when(~F.col("blocks"), ALLOW).otherwise(default)
    )
    return (
        index.with_best_rule(parsed_urls).withColumn("verdict", verdict).drop("blocks")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(key: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(key), 64 - bits).alias("digest")


def _find_longest_matching_rule(
    probes: pa.Array, probe_digests: pa.Array, shards: tuple[str, ...]
) -> pa.Array:
    """Return each page's longest candidate key that matches a rule, taking the first on ties."""
    keys = probes.flatten()
    digests = probe_digests.flatten().to_numpy()
    is_match = np.zeros(len(keys), bool)
    blocks = np.zeros(len(keys), bool)
    digest_order = np.argsort(digests)
    for shard in (batch for name in shards for batch in _memory_map_shard(name)):
        rule_digests = shard["digest"].to_numpy()
        low = np.searchsorted(digests, rule_digests[0], "left", digest_order)
        key_idx = digest_order[
            low : np.searchsorted(digests, rule_digests[-1], "right", digest_order)
        ]
        starts = np.searchsorted(rule_digests, digests[key_idx], "left")
        hits, offsets = enumerate_runs(
            np.searchsorted(rule_digests, digests[key_idx], "right") - starts
        )
        candidate_rules = shard.take(starts[hits] + offsets)
        key_idx = key_idx[hits]
        is_exact = pc.equal(candidate_rules["rule"], keys.take(key_idx)).to_numpy(False)
        is_match[key_idx[is_exact]] = True
        blocks[key_idx[is_exact]] = candidate_rules["blocks"].to_numpy(False)[is_exact]

    match_idx = np.flatnonzero(is_match)
    match_idx = match_idx[
        np.argsort(-pc.utf8_length(keys.take(match_idx)).to_numpy(), kind="stable")
    ]
    page_idx, longest = np.unique(
        probes.value_parent_indices().to_numpy()[match_idx], return_index=True
    )
    best_idx = np.full(len(probes), -1)
    best_idx[page_idx] = match_idx[longest]
    best_idx = pa.array(best_idx, mask=best_idx < 0)
    return to_struct_array(
        rule=keys.take(best_idx), blocks=pa.array(blocks).take(best_idx)
    )


@cache
def _memory_map_shard(shard: str) -> list[pa.RecordBatch]:
    """Memory-map a shard. An executor's first worker converts the local copy to Arrow IPC."""
    parquet_path = SparkFiles.get(shard)
    arrow_path = f"{parquet_path}.arrow"
    if not os.path.exists(arrow_path):
        rules = pq.ParquetFile(parquet_path).read().combine_chunks()
        tmp_path = f"{arrow_path}.{uuid.uuid4().hex}"
        with pa.ipc.new_file(tmp_path, rules.schema) as writer:
            writer.write_table(rules)
        os.replace(tmp_path, arrow_path)
    return [
        batch
        for batch in pa.ipc.open_file(pa.memory_map(arrow_path)).read_all().to_batches()
        if batch
    ]
