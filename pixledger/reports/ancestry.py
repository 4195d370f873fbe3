"""Which releases grew from which, and which have nothing to do with each other.

A placeholder file can lie in nearly every release, so neither report pairs up the releases that share a file.
"""

from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.operators.graphs import connected_components, follow_to_root
from pixledger.operators.joins import salted_join
from pixledger.operators.manifests import get_release_images, get_versioned_images
from pixledger.operators.ordering import with_position
from pixledger.session import checkpoint, checkpoint_as_table
from pixledger.sources.contents import content_digest, with_header

INITIAL_LOOKBACK = 8
_LOOKBACK_GROWTH_FACTOR = 8
_VERSION_DIGITS = 18


def _collapse_names_by_release_set(held: DataFrame) -> DataFrame:
    """Keep one of all names that the very same releases hold, with their number as its ``weight``."""
    digest = F.sha2("release", 256)
    holders = [
        F.bit_xor(F.xxhash64(F.substring(digest, at, 32))).alias(f"holders_{at}")
        for at in (1, 33)
    ]
    alike = held.groupBy("name").agg(*holders).groupBy("holders_1", "holders_33")
    folded = alike.agg(F.min("name").alias("name"), F.count("*").alias("weight"))
    return salted_join(held, folded.select("name", "weight"), ["name"])


def _find_candidate_parents(
    searching: DataFrame, holdings: DataFrame, walked: int, reach: int
) -> DataFrame:
    """Follow each name of a release further back, from ``walked`` to ``reach`` earlier holders, and weigh the pairs.

    ``seen`` weighs the names by which a pair met, apart by the reach that each ``needs`` to meet all its holders.
    ``stops`` weighs those that need more than this reach and whose walk stopped at this parent.
    """
    position = F.col("position")
    earlier = F.col("earlier")
    band = F.sequence(F.greatest(position - reach, F.lit(1)), position - walked - 1)
    steps = searching.filter(position - walked > 1).withColumn(
        "earlier", F.explode(band)
    )
    holders = holdings.select(
        "name", position.alias("earlier"), F.col("release").alias("parent")
    )
    stopped = (F.col("needs") > reach) & (earlier == position - reach)
    # Size estimates ignore the explode, so without the hint the steps could be taken for small and broadcast.
    return (
        steps.join(holders.hint("merge"), ["name", "earlier"])
        .groupBy("release", "parent", "needs")
        .agg(
            F.sum("weight").alias("seen"),
            F.sum(F.when(stopped, F.col("weight")).otherwise(0)).alias("stops"),
        )
    )


def _count_shared_names(
    pairs: DataFrame, holdings: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Count the names that each pair shares, by looking up those of the smaller release in the larger."""
    sized = pairs.join(sizes, "release").join(
        sizes.toDF("parent", "parent_names"), "parent"
    )
    ends = F.sort_array(
        F.array(
            F.struct("names", "release"),
            F.struct(
                F.col("parent_names").alias("names"), F.col("parent").alias("release")
            ),
        )
    )["release"]
    return (
        sized.select(
            "release", "parent", ends[0].alias("smaller"), ends[1].alias("larger")
        )
        .join(
            holdings.select(F.col("release").alias("smaller"), "name", "weight"),
            "smaller",
        )
        .join(
            holdings.select(F.col("release").alias("larger"), "name"),
            ["larger", "name"],
        )
        .groupBy("release", "parent")
        .agg(F.sum("weight").alias("shared"))
    )


def _score(shared: Column, parent: Column) -> Column:
    """More shared names win, and then the later parent."""
    return F.struct(shared.alias("shared"), parent.alias("parent"))


def _find_best_parents(holdings: DataFrame, sizes: DataFrame, reach: int) -> DataFrame:
    """For each release the earlier one that shares most names with it, exactly, by a threshold algorithm.

    Candidates are the releases met within ``reach``. A release that was not met can share only the names whose
    walk stopped short, and if it shares them all it lies before every such stop. The search for a release is over
    when its best candidate reaches that threshold. Otherwise its walks, and no others, go on from where they stopped.
    """
    parent, seen = F.col("parent"), F.col("seen")
    reaches = takewhile(
        lambda longer: longer < 2**62,
        (reach * _LOOKBACK_GROWTH_FACTOR**step for step in count()),
    )
    needs = F.coalesce(
        *(F.when(F.col("position") - 1 <= longer, longer) for longer in reaches)
    )
    searching, settled = holdings.filter("position > 1").withColumn("needs", needs), []
    met = _find_candidate_parents(searching, holdings, 0, reach)
    while True:
        met = checkpoint_as_table(met)
        pairs = met.groupBy("release", parent).agg(
            F.sum(seen).alias("seen"),
            F.sum(F.when(F.col("needs") <= reach, seen).otherwise(0)).alias("closed"),
            F.sum("stops").alias("stops"),
        )
        bounds = pairs.groupBy("release").agg(
            _score(F.sum("stops"), F.min(F.when(F.col("stops") > 0, parent))).alias(
                "threshold"
            ),
            F.max(_score(seen, parent)).alias("best_seen"),
        )
        at_most = F.col("closed") + F.col("threshold.shared")
        could_do_better = _score(at_most, parent) > F.col("best_seen")
        contenders = (
            salted_join(pairs, bounds, ["release"])
            .filter(could_do_better)
            .select("release", parent)
        )
        recounted = _count_shared_names(contenders, holdings, sizes).groupBy("release")
        exact = recounted.agg(
            F.max(_score(F.col("shared"), parent)).alias("best_recounted")
        )
        best = F.greatest("best_seen", "best_recounted")
        verdicts = checkpoint_as_table(
            bounds.join(exact, "release", "left").select(
                "release",
                best.alias("best"),
                (best >= F.col("threshold")).alias("is_final"),
            )
        )
        settled.append(verdicts.filter("is_final").select("release", "best.*"))
        unsettled = verdicts.filter(~F.col("is_final"))
        if unsettled.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        searching, met = (
            rows.join(unsettled, "release", "left_semi") for rows in (searching, met)
        )
        further = _find_candidate_parents(
            searching, holdings, reach, reach * _LOOKBACK_GROWTH_FACTOR
        )
        met, reach = (
            met.withColumn("stops", F.lit(0)).unionByName(further),
            reach * _LOOKBACK_GROWTH_FACTOR,
        )


def release_lineage(
    served: DataFrame, first_reach: int = INITIAL_LOOKBACK
) -> DataFrame:
    """Each release's ``parent``, the earlier release that shares most names with it, and its line's ``root``.

    ``first_reach`` changes only how many passes the search takes, never the result.
    """
    sortable = F.concat(
        F.lpad(F.col("version").cast("string"), _VERSION_DIGITS, "0"), "folder"
    )
    held = checkpoint(
        get_versioned_images(served)
        .select(sortable.alias("release"), "name")
        .distinct()
    )
    holdings = checkpoint_as_table(
        with_position(_collapse_names_by_release_set(held), ["name"], ["release"])
    )
    sizes = checkpoint(holdings.groupBy("release").agg(F.sum("weight").alias("names")))
    releases = sizes.join(
        _find_best_parents(holdings, sizes, first_reach), "release", "left"
    )
    roots = follow_to_root(releases.select(F.col("release").alias("node"), "parent"))

    def folder_of(release: str) -> Column:
        return F.substr(release, F.lit(_VERSION_DIGITS + 1))

    return releases.join(roots.withColumnRenamed("node", "release"), "release").select(
        folder_of("release").alias("folder"),
        "names",
        folder_of("parent").alias("parent"),
        F.zeroifnull("shared").alias("shared_names"),
        folder_of("root").alias("root"),
        "depth",
    )


def release_families(served: DataFrame) -> DataFrame:
    """Group the folders that share readable image bytes, directly or through other folders.

    All holders of a body are linked to the smallest of them, which connects them just as all pairs would.
    """
    images = with_header(
        get_release_images(served).withColumn("digest", content_digest(served))
    )
    readable_digest = F.when(F.col("width").isNotNull(), F.col("digest")).alias(
        "digest"
    )
    holdings = checkpoint(images.select("folder", readable_digest).distinct())
    readable = holdings.dropna(subset="digest")
    hubs = readable.groupBy("digest").agg(F.min("folder").alias("hub"))
    edges = (
        salted_join(readable, hubs, ["digest"])
        .select("folder", "hub")
        .toDF("node", "neighbour")
    )

    bodies = hubs.groupBy(F.col("hub").alias("folder")).agg(
        F.count("*").alias("bodies")
    )
    members = checkpoint(
        holdings.select("folder")
        .distinct()
        .join(bodies, "folder", "left")
        .join(connected_components(edges).toDF("folder", "family"), "folder", "left")
        .withColumn("family", F.coalesce("family", "folder"))
    )
    families = members.groupBy("family").agg(
        F.count("*").alias("family_folders"),
        F.zeroifnull(F.sum("bodies")).alias("family_images"),
    )
    sized = salted_join(members, families, ["family"])
    return sized.select("folder", "family", "family_folders", "family_images")
