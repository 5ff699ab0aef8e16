"""Approximate nearest-neighbor search for station days with similar 24-hour temperature profiles on other dates.

Profiles are partitioned into cells around sampled pivots. Oversized cells are split recursively, so each fits in a
task regardless of network size. In a dense network, a query's own cell mostly contains profiles from the same
date. Each split therefore routes the query to the cell of its nearest sampled profile from another date, and also
probes the cells of its two nearest pivots. The cost per query grows at most linearly with the split depth.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tempolake.operators.dedup import top_n_per_key
from tempolake.operators.joins import with_join_hint, materialize_join_side
from tempolake.operators.series import build_hourly_arrays
from tempolake.schema import AIR_TEMP
from tempolake.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_and_count,
)
from tempolake.sources.tables import read_silver

# Serialize the array helpers below with each task, so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_CAPACITY = 3000

_HOURS = 24
_ROWS_PER_TASK = 20_000
_SEEKERS_AT_ONCE = 256
_MOST_CHILDREN = 256
_SAMPLES_PER_CHILD = 16
# Row roles in a cell: candidate neighbor, query, probe (a query that spawns no more probes), or sample for a split.
_CANDIDATE, _SEEKER, _GUEST, _SAMPLE = range(4)
_DAY = ["station_id", "data_local"]
_VISIT = [*_DAY, "profile", "role", "cell"]


def build_daily_profiles(silver: DataFrame) -> DataFrame:
    """Build a `profile` array for each station day with a finite air temperature on the hour for all 24 hours."""
    return (
        build_hourly_arrays(silver, AIR_TEMP)
        .filter(f"offset = 0 AND hours = {_HOURS}")
        .select(*_DAY, "profile")
    )


def _to_profile_matrix(rows: pa.Table) -> np.ndarray:
    return rows["profile"].combine_chunks().flatten().to_numpy().reshape(-1, _HOURS)


def _compute_distance_scores(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise scores that rank the targets by Euclidean distance from each point."""
    centroid = targets.mean(axis=0)
    return ((targets - centroid) ** 2).sum(axis=1) - 2 * (points - centroid) @ (
        targets - centroid
    ).T


def _find_nearest_on_other_dates(
    queries: pa.Table, candidates: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices pairing each query with up to `count` nearest candidates from other dates."""
    points = _to_profile_matrix(queries)
    targets = _to_profile_matrix(candidates)
    query_dates, candidate_dates = (
        table["data_local"].to_numpy() for table in (queries, candidates)
    )
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(points) if len(targets) else 0, _SEEKERS_AT_ONCE):
        batch = np.arange(start, min(start + _SEEKERS_AT_ONCE, len(points)))
        scores = np.where(
            query_dates[batch, None] == candidate_dates,
            np.inf,
            _compute_distance_scores(points[batch], targets),
        )
        for _ in range(count):
            nearest = (batch - start, scores.argmin(axis=1))
            pairs.append(np.stack([batch, nearest[1]])[:, scores[nearest] < np.inf])
            scores[nearest] = np.inf
    return tuple(np.concatenate(pairs, axis=1))


def _assign_child_cells(rows: pa.Table) -> pa.Table:
    """Route one shard of an oversized cell to child cells. Shards share a sample, so they choose the same pivots."""
    is_sample = rows["role"].to_numpy() == _SAMPLE
    sample = rows.filter(is_sample).sort_by(
        [(name, "ascending") for name in reversed(_DAY)]
    )
    pivots = np.unique(_to_profile_matrix(sample)[::_SAMPLES_PER_CHILD], axis=0)
    visits = rows.filter(~is_sample).select(_VISIT)
    roles = visits["role"].to_numpy()
    nearest_pivots = (
        _compute_distance_scores(_to_profile_matrix(visits), pivots)
        .argsort(axis=1, kind="stable")[:, :2]
        .astype(np.int32)
    )

    primary_cells = nearest_pivots[:, 0].copy()
    query_indices = np.flatnonzero(roles != _CANDIDATE)
    matched_indices, sample_indices = _find_nearest_on_other_dates(
        visits.take(query_indices), sample, 1
    )
    primary_cells[query_indices[matched_indices]] = _compute_distance_scores(
        _to_profile_matrix(sample), pivots
    ).argmin(axis=1)[sample_indices]
    probe_indices, pivot_ranks = np.nonzero(
        (roles == _SEEKER)[:, None] & (nearest_pivots != primary_cells[:, None])
    )
    probes = visits.take(probe_indices).set_column(
        3, "role", pa.array(np.full(len(probe_indices), _GUEST, np.int32))
    )
    routes = (
        (visits, primary_cells),
        (probes, nearest_pivots[probe_indices, pivot_ranks]),
    )
    return pa.concat_tables(
        pa.table([*table.columns, pa.array(child_ids)], names=[*_VISIT, "child"])
        for table, child_ids in routes
    )


def _find_nearest_in_cell(rows: pa.Table, count: int) -> pa.Table:
    """Find the `count` nearest candidates from other dates for each query and probe in a shard."""
    is_candidate = rows["role"].to_numpy() == _CANDIDATE
    queries = rows.filter(~is_candidate)
    candidates = rows.filter(is_candidate)
    points = _to_profile_matrix(queries)
    targets = _to_profile_matrix(candidates)
    query_indices, neighbor_indices = _find_nearest_on_other_dates(
        queries, candidates, count
    )
    return pa.table(
        {
            **{name: queries[name].take(query_indices) for name in _DAY},
            "analog_station_id": candidates["station_id"].take(neighbor_indices),
            "analog_date": candidates["data_local"].take(neighbor_indices),
            "distance": np.linalg.norm(
                points[query_indices] - targets[neighbor_indices], axis=1
            ),
        }
    )


def _compute_cell_sizes(visits: DataFrame) -> DataFrame:
    """Count each cell's `candidates` and the `shards` needed to keep tasks small."""
    return visits.groupBy("cell").agg(
        count_if(col("role") == _CANDIDATE).alias("candidates"),
        ceil(F.count("*") / _ROWS_PER_TASK).alias("shards"),
    )


def _assign_shards(replicated_role: int) -> Column:
    """Hash-partition a cell's rows into shards, copying rows with `replicated_role` to every shard."""
    hashed_shard = array(pmod(xxhash64(*_DAY), "shards"))
    return explode(
        when(col("role") == replicated_role, expr("sequence(0, shards - 1)")).otherwise(
            hashed_shard
        )
    )


def _partition_into_cells(visits: DataFrame, capacity: int) -> DataFrame:
    """Split cells around sampled pivots until none has more than `capacity` candidates."""
    checkpoint = IterationCheckpoint("analog-cells")
    for depth in itertools.count():
        visits, _ = checkpoint.advance(visits)
        oversized_cells, oversized_count = materialize_and_count(
            _compute_cell_sizes(visits).filter(f"candidates > {capacity:d}"),
            "full-cells",
        )
        if not oversized_count:
            break
        oversized_cells = with_join_hint(oversized_cells, oversized_count)
        rows_to_split = visits.join(oversized_cells, "cell")
        # Deeper levels sample at a higher rate with the same hash, so the profile that routed a query is sampled again.
        num_pivots = (
            least(ceil(3 * col("candidates") / capacity), lit(_MOST_CHILDREN)) + depth
        )
        is_sampled = (
            F.abs(xxhash64(*_DAY, lit("lot")) / 2.0**63) * col("candidates")
            < num_pivots * _SAMPLES_PER_CHILD
        )
        sample = rows_to_split.filter(
            (col("role") == _CANDIDATE) & is_sampled
        ).withColumn("role", lit(_SAMPLE))
        children = (
            rows_to_split.unionByName(sample)
            .withColumn("shard", _assign_shards(_SAMPLE))
            .groupBy("cell", "shard")
            .applyInArrow(
                _assign_child_cells,
                visits.select(*_VISIT, lit(None).cast("int").alias("child")).schema,
            )
            .withColumn("cell", xxhash64("cell", "child"))
        )
        visits = children.select(*_VISIT).unionByName(
            visits.join(oversized_cells, "cell", "anti")
        )
    return visits


def _search(visits: DataFrame, count: int) -> DataFrame:
    """Find each query's `count` nearest candidates in every cell it is assigned to."""
    return (
        visits.join(
            materialize_join_side(_compute_cell_sizes(visits), "cell-sizes"), "cell"
        )
        .withColumn("shard", _assign_shards(_CANDIDATE))
        .groupBy("cell", "shard")
        .applyInArrow(
            lambda rows: _find_nearest_in_cell(rows, count),
            "station_id long, data_local date, analog_station_id long, analog_date date, distance double",
        )
    )


def _rank_analogs(matches: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_key(
        matches, _DAY, ["distance", "analog_date", "analog_station_id"], count
    )
    return ranked.select(*_DAY, "place", "analog_station_id", "analog_date", "distance")


def _assign_to_single_cell(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    candidate_rows, query_rows = (
        df.withColumns({"role": lit(role), "cell": lit(0).cast("long")}).select(*_VISIT)
        for df, role in ((candidates, _CANDIDATE), (queries, _SEEKER))
    )
    return candidate_rows.union(query_rows)


def _select_candidates(profiles: DataFrame, count: int) -> DataFrame:
    """Limit duplicate profiles, keeping enough that `count` remain after excluding any one date."""
    hashed = profiles.withColumn("digest", xxhash64("profile"))
    return top_n_per_key(
        top_n_per_key(hashed, ["digest", "data_local"], ["station_id"], count),
        ["digest"],
        _DAY,
        2 * count,
    )


def _select_fallback_candidates(profiles: DataFrame, count: int) -> DataFrame:
    """Select fallbacks for queries with too few matches, so that `count` remain after excluding any one date."""
    return (
        top_n_per_key(profiles, ["data_local"], ["station_id"], count)
        .orderBy("data_local", "place")
        .limit(2 * count)
    )


def find_analogs(
    profiles: DataFrame, count: int = 3, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Find each profile's `count` approximate nearest neighbors from other dates, with exact Euclidean distances."""
    if capacity < 2 * count:
        raise ValueError("A cell must be able to hold all equal candidates")
    profiles, profile_count = materialize_and_count(profiles, "profiles")
    visits = _partition_into_cells(
        _assign_to_single_cell(_select_candidates(profiles, count), profiles), capacity
    )
    is_last_rank = col("place") == count
    matches, complete_count = materialize_and_count(
        _rank_analogs(_search(visits, count), count), "analogs", is_last_rank
    )
    if complete_count == profile_count:
        return matches

    incomplete_queries = materialize(
        profiles.join(matches.filter(is_last_rank).hint("merge"), _DAY, "anti"),
        "unserved-days",
    )
    fallback_matches = _search(
        materialize(
            _assign_to_single_cell(
                _select_fallback_candidates(profiles, count), incomplete_queries
            ),
            "analog-cells",
        ),
        count,
    )
    return _rank_analogs(
        matches.drop("place").union(fallback_matches).distinct(), count
    )


def analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station day's three most similar days in the network, for forecasting and filling long gaps."""
    return find_analogs(build_daily_profiles(read_silver(spark, data_dir)))
