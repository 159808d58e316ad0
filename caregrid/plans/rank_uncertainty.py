"""How certain each hospital's national rank is, by resampling its results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions.numeric import exact_mean, round2
from caregrid.operators.analytics import competition_rank
from caregrid.plans.build import build_for
from caregrid.session import scratch_path

BLOCK = 1 << 20  # counts held at once while one hospital is resampled


def resampled_means(scores: np.ndarray, counts: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Means of ``resamples`` draws, each as large as the data and with
    replacement, from ``scores`` that occur ``counts`` times."""
    rng, n = np.random.default_rng(seed), counts.sum()
    rows = max(1, BLOCK // len(scores))
    return np.concatenate([rng.multinomial(n, counts / n, min(rows, resamples - done)) @ scores
                           for done in range(0, resamples, rows)]) / n


def hundredths(means: np.ndarray) -> np.ndarray:
    """Means rounded as in reports (to 10 decimals, then to 2), times 100."""
    fine = np.rint(means * 1e10).astype(np.int64)
    return np.sign(fine) * ((np.abs(fine) + 50_000_000) // 100_000_000)


def rank_uncertainty(facts: DataFrame, resamples: int = 400, tail: float = 0.05) -> DataFrame:
    """Each hospital's rank by composite score, and the ranks that cut off the
    lowest and the highest ``tail`` of its ranks over many resamples.

    A resample draws the facts of every hospital anew and ranks all hospitals by
    them. Only how often a hospital has each score matters for that, so facts are
    counted per distinct score before Python sees them, and a hospital with very
    many facts costs no more than its distinct scores. Draws are seeded by the
    hospital's id: running again gives the same rows. Facts without a score are
    left out.

    Draws move as arrays, one for each resample of a block of hospitals: first to
    the other blocks of their resample to be ranked, then back to their block. A
    task that ranks a resample holds a few numbers per hospital.
    """
    spark = facts.sparkSession
    scored = facts.filter("score IS NOT NULL")
    composites = scored.groupBy("facility_id").agg(round2(exact_mean(F.col("score"))).alias("composite_score"))
    ranked = competition_rank(composites, "composite_score", "composite_rank")
    place = max(1, round(tail * resamples))

    def drawn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                means = np.stack([hundredths(resampled_means(np.asarray(s, float), np.asarray(n, np.int64), resamples, seed))
                                  for s, n, seed in zip(frame["scores"], frame["counts"], frame["seed"])], axis=1)
                ids = list(frame["facility_id"])
                yield pd.DataFrame({"block": ids[0], "facilities": [ids] + [None] * (resamples - 1),
                                    "resample": range(resamples), "means": list(means)})

    def placed(resample: pd.DataFrame) -> pd.DataFrame:
        ordered = np.sort(np.concatenate(list(resample["means"])))
        ranks = [(len(ordered) - np.searchsorted(ordered, m, "right") + 1).astype(np.int32) for m in resample["means"]]
        return pd.DataFrame({"block": resample["block"], "facilities": resample["facilities"], "ranks": ranks})

    def cut_off(block: pd.DataFrame) -> pd.DataFrame:
        ranks = np.sort(np.stack(list(block["ranks"])), axis=0)
        return pd.DataFrame({"facility_id": block["facilities"].dropna().iloc[0],
                             "rank_low": ranks[place - 1], "rank_high": ranks[-place]})

    path = scratch_path(spark, "resampled-composites")
    (scored.groupBy("facility_id", F.col("score").cast("double").alias("score")).agg(F.count(F.lit(1)).alias("n"))
     .groupBy("facility_id").agg(F.sort_array(F.collect_list(F.struct("score", "n"))).alias("s"))
     .select("facility_id", F.col("s.score").alias("scores"), F.col("s.n").alias("counts"),
             F.abs(F.xxhash64("facility_id") % (1 << 62)).alias("seed"))
     .mapInPandas(drawn, "block string, facilities array<string>, resample int, means array<long>").write.parquet(path))
    ranks = (spark.read.parquet(path)
             .groupBy("resample").applyInPandas(placed, "block string, facilities array<string>, ranks array<int>")
             .groupBy("block").applyInPandas(cut_off, "facility_id string, rank_low int, rank_high int"))
    return ranked.join(ranks, "facility_id").select("facility_id", "composite_score", "composite_rank", "rank_low", "rank_high")


def rank_uncertainty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_uncertainty(build_for(spark, source_dir).fact_hospital_measures())
