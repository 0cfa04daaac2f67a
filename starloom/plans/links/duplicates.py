"""Entity resolution for parties entered more than once under different ids.

Two parties match if their names match and they share another attribute. Name comparison ignores
case, accents, punctuation and word order. With strong evidence (a shared account, a shared customer
code, or ids that differ only in case or padding), names may also differ by one typo. A unit is
shared by many people, so unit-based matches require identical words.

A match is low-confidence if it relies only on a unit (possibly namesakes) or on a typo in a short
word (possibly relatives). Low-confidence matches are not transitive and are only flagged for review.

Every rule is a key equality. Parties that share a key are each linked to the minimum party id,
which avoids pairwise comparisons and any need to cap or truncate candidate blocks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.link_types import LinkType
from starloom.functions.names import name_words, typo_keys
from starloom.operators.graph import connected_components
from starloom.operators.joins import join_inner
from starloom.operators.snapshots import union_all
from starloom.plans.accounts import get_links_for_role, get_party_links
from starloom.scratch import Scratch, materialize
from starloom.sources.catalog import ParquetSources, Sources

# Evidence types: the attributes that two parties can share.
SAME_ACCOUNT = "account"
SAME_CODE = "code"
SAME_ID = "id"
SAME_UNIT = "unit"

_BLOCKING_KEY = ["evidence", "clue"]
_MATCH_KEY = [*_BLOCKING_KEY, "sure", "name_key"]
# Values without a letter or digit are treated as placeholders.
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def get_latest_party_names(sources: Sources, day: date) -> DataFrame:
    """Return each party's latest name containing a letter or digit, as of ``day``."""
    is_valid = F.col("ip_id").isNotNull() & F.col("ip_nm").rlike(_ALPHANUMERIC_PATTERN)
    valid_rows = sources.table("ip").filter(is_valid & (F.col("snap_dt") <= day))
    latest = valid_rows.groupBy("ip_id").agg(
        F.max(F.struct("snap_dt", "ld_ts", "ip_nm"))["ip_nm"].alias("ip_nm"),
        F.count("*").alias("sightings"),
    )
    return latest.withColumn("words", name_words(F.col("ip_nm")))


def find_duplicate_parties(sources: Sources, day: date) -> DataFrame:
    """Return one row per duplicate party, with the survivor to merge it into and the evidence.

    High-confidence matches are clustered transitively. Each cluster's survivor is the party that
    appears most often in the snapshots, so a correct id is preferred over a malformed one; ties go
    to the lowest id. A survivor that has a low-confidence match to a cluster with a better-ranked
    survivor is proposed with ``needs_check``, and ``group_size`` then counts both clusters.
    """
    with Scratch(sources.table("ip").sparkSession) as scratch:
        parties = scratch.keep(get_latest_party_names(sources, day))
        matches = scratch.keep(_find_matches(scratch, sources, day, parties))
        high_confidence = matches.filter("sure")
        low_confidence = matches.filter("NOT sure")
        members = scratch.keep(_with_survivors(scratch, matches, parties))
        merges = members.join(
            high_confidence.groupBy("ip_id").agg(_aggregate_evidence()), "ip_id"
        ).select(
            "party",
            "survivor",
            "evidence",
            F.lit(False).alias("needs_check"),
            "survivor.members",
        )
        proposals = merges.union(
            _find_review_candidates(scratch, low_confidence, members)
        )
        return materialize(
            _format_merge_proposals(proposals.filter("party.ip_id != survivor.ip_id"))
        )


def _find_matches(
    scratch: Scratch, sources: Sources, day: date, parties: DataFrame
) -> DataFrame:
    """Return each party's shared match keys, with the minimum party id per key as ``first_id``."""
    blocking_keys = scratch.keep(_build_blocking_keys(sources, day, parties))
    shared_keys = scratch.keep(
        _filter_shared_keys(blocking_keys, _BLOCKING_KEY).drop("first_id")
    )
    candidates = join_inner(shared_keys, parties.select("ip_id", "words"), ["ip_id"])
    words = F.col("words")
    is_unit_block = F.col("evidence") == SAME_UNIT
    low_confidence_keys = F.when(is_unit_block, F.array(F.xxhash64(words))).otherwise(
        typo_keys(words, 2)
    )
    name_keys = F.when(~F.col("sure"), low_confidence_keys).when(
        ~is_unit_block, typo_keys(words)
    )
    match_keys = candidates.withColumn("sure", F.explode(F.lit([True, False]))).select(
        "ip_id", *_BLOCKING_KEY, "sure", F.explode(name_keys).alias("name_key")
    )
    return _filter_shared_keys(scratch.keep(match_keys), _MATCH_KEY)


def _with_survivors(
    scratch: Scratch, matches: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return each matched ``party`` and its cluster's ``survivor`` as structs that sort best first."""
    edges = matches.filter("sure").select("ip_id", "first_id").toDF("source", "target")
    party = F.struct((-F.col("sightings")).alias("rank"), "ip_id", "ip_nm", "words")
    members = scratch.keep(
        parties.join(matches.select("ip_id").distinct(), "ip_id", "left_semi")
        .join(connected_components(edges).toDF("ip_id", "component"), "ip_id", "left")
        .select(
            "ip_id",
            F.coalesce("component", "ip_id").alias("component"),
            party.withField("members", F.lit(1).cast("bigint")).alias("party"),
        )
    )
    survivor = F.min("party").withField("members", F.count("*")).alias("survivor")
    return join_inner(
        members, members.groupBy("component").agg(survivor), ["component"]
    )


def _find_review_candidates(
    scratch: Scratch, low_confidence: DataFrame, members: DataFrame
) -> DataFrame:
    """Pair each survivor with the best-ranked one among clusters sharing a low-confidence key."""
    survivor_keys = scratch.keep(
        join_inner(low_confidence, members.select("ip_id", "survivor"), ["ip_id"])
    )
    best_per_key = survivor_keys.groupBy(*_MATCH_KEY).agg(
        F.min("survivor").alias("best")
    )
    pairs = (
        join_inner(survivor_keys, best_per_key, _MATCH_KEY)
        .groupBy("survivor", "best")
        .agg(_aggregate_evidence())
    )
    best_matches = pairs.groupBy("survivor").agg(
        F.min(F.struct("best", "evidence")).alias("match")
    )
    combined_size = F.col("survivor.members") + F.col("match.best.members")
    return best_matches.select(
        "survivor", "match.best", "match.evidence", F.lit(True), combined_size
    )


def _aggregate_evidence() -> Column:
    return F.array_join(F.sort_array(F.collect_set("evidence")), ",").alias("evidence")


def _format_merge_proposals(proposals: DataFrame) -> DataFrame:
    name = F.array_join("party.words", " ")
    survivor_name = F.array_join("survivor.words", " ")
    distance = F.try_divide(
        F.levenshtein(name, survivor_name),
        F.greatest(F.length(name), F.length(survivor_name)),
    )
    return proposals.select(
        "party.ip_id",
        "party.ip_nm",
        F.col("survivor.ip_id").alias("survivor_id"),
        F.col("survivor.ip_nm").alias("survivor_nm"),
        (1 - distance).alias("name_similarity"),
        "evidence",
        "needs_check",
        F.col("members").alias("group_size"),
    )


def _build_blocking_keys(sources: Sources, day: date, parties: DataFrame) -> DataFrame:
    customers = sources.table("cst").filter(F.col("snap_dt") <= day)
    unit_links = get_party_links(sources, [day], LinkType.CUSTOMER_UNIT)
    keys_by_evidence = {
        SAME_ACCOUNT: get_links_for_role(sources, [day], "cst_id").select(
            "cst_id", "ar_id"
        ),
        SAME_CODE: customers.select("cst_id", "unq_id_in_src_stm"),
        SAME_ID: parties.select("ip_id", F.lower(F.trim("ip_id"))),
        SAME_UNIT: unit_links.select("sbj_ip_id", "obj_ip_id"),
    }
    blocking_keys = union_all(
        df.toDF("ip_id", "clue").withColumn("evidence", F.lit(evidence))
        for evidence, df in keys_by_evidence.items()
    )
    return (
        blocking_keys.dropna()
        .filter(F.col("clue").rlike(_ALPHANUMERIC_PATTERN))
        .distinct()
    )


def _filter_shared_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep rows whose key is shared by multiple parties, adding the minimum id as ``first_id``."""
    id_bounds = df.groupBy(*key_cols).agg(
        F.min("ip_id").alias("first_id"), F.max("ip_id").alias("last_id")
    )
    shared_keys = id_bounds.filter(F.col("first_id") != F.col("last_id")).drop(
        "last_id"
    )
    return join_inner(df, shared_keys, key_cols)


def duplicate_party_match(
    spark: SparkSession, source_dir: str, day: date | None = None
) -> DataFrame:
    """Propose parties to merge, as of ``day`` or the latest party snapshot.

    ``needs_check`` flags proposals that rely only on a shared unit or on a typo in a short word.
    """
    sources = ParquetSources(spark, source_dir)
    return find_duplicate_parties(sources, day or sources.latest_date("ip"))
