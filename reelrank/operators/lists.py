"""Operators over recommendation lists.

Two shapes are used. *Nested* lists hold one row per member with an array of
``STRUCT<movie_id, score>`` best first. *Flat* entries hold one row per list
entry: ``user_id, rank, movie_id, score``. Every re-ranking works within one
member's rows, so after the first shuffle on ``user_id`` joins with catalogue
tables are broadcast and the per-member windows need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.catalog import genre_tokens, normalized_genre
from reelrank.operators.catalog import first_genre, movie_genres, movies_with_year

ENTRY = "STRUCT<movie_id: BIGINT, score: FLOAT>"


def empty_entries() -> Column:
    """An empty list of entries."""
    return F.array().cast(f"array<{ENTRY}>")


def by_score_then_movie(left: Column, right: Column) -> Column:
    """Array comparator: score descending (NULL last), then movie_id ascending."""
    by_movie = (
        F.when(left["movie_id"] < right["movie_id"], -1).when(left["movie_id"] > right["movie_id"], 1).otherwise(0)
    )
    return (
        F.when(left["score"].isNull() & right["score"].isNull(), by_movie)
        .when(left["score"].isNull(), 1)
        .when(right["score"].isNull(), -1)
        .when(left["score"] > right["score"], -1)
        .when(left["score"] < right["score"], 1)
        .otherwise(by_movie)
    )


def current_list_rows(served: DataFrame) -> DataFrame:
    """Each member's newest stored list as stored: latest generated_at, then greater model_version."""
    newest = F.max_by(
        F.struct("model_version", "generated_at", "recommendations"), F.struct("generated_at", "model_version")
    )
    return served.groupBy("user_id").agg(newest.alias("row")).select("user_id", "row.*")


def ranked_list_entries(lists: DataFrame, keys: list[str]) -> DataFrame:
    """Stored lists (one per ``keys``) re-ranked as flat entries.

    NULL movies are dropped, a movie listed twice keeps its best score, and
    entries are numbered by score descending, then movie_id ascending. After
    the shuffle that produced one list per member, the per-movie reduction and
    the ranking window reuse the same ``user_id`` partitioning.
    """
    entries = lists.select(*keys, F.explode("recommendations").alias("e")).where(F.col("e.movie_id").isNotNull())
    best = entries.groupBy(*keys, F.col("e.movie_id").alias("movie_id")).agg(F.max("e.score").alias("score"))
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("score"), F.asc("movie_id"))
    return best.withColumn("rank", F.row_number().over(window).cast("int"))


def current_lists(served: DataFrame) -> DataFrame:
    """Flat current-list entries ``user_id, rank, movie_id, score``; empty lists give no rows."""
    return ranked_list_entries(current_list_rows(served), ["user_id"]).select("user_id", "rank", "movie_id", "score")


def flatten_lists(served: DataFrame) -> DataFrame:
    """Every stored list of every version unnested with its 1-based stored position."""
    return served.select("user_id", "model_version", F.posexplode("recommendations").alias("pos", "entry")).select(
        "user_id",
        "model_version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.movie_id").alias("movie_id"),
        F.col("entry.score").alias("score"),
    )


def nest_entries(entries: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Flat entries back into one array per member, in rank order.

    Cut lists to their final length before nesting: the collected group is
    then bounded by that length.
    """
    fields = fields or ["movie_id", "score"]
    collected = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return entries.groupBy("user_id").agg(
        F.transform(collected, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("recommendations")
    )


def rerank(entries: DataFrame, order: list, k: int | None = None, by: str = "user_id") -> DataFrame:
    """Number each member's (or ``by`` group's) rows 1, 2, ... in ``order`` and keep ranks up to ``k``."""
    window = Window.partitionBy(by).orderBy(*order)
    out = entries.withColumn("rank", F.row_number().over(window).cast("int"))
    return out.where(F.col("rank") <= k) if k is not None else out


def served_list_stats(served: DataFrame) -> DataFrame:
    """Members with a current list, entries in those lists as stored, and the mean length."""
    lengths = current_list_rows(served).select(F.coalesce(F.size("recommendations"), F.lit(0)).alias("n"))
    totals = lengths.agg(
        F.count(F.lit(1)).alias("total_users"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_recommendations")
    )
    return totals.withColumn(
        "avg_recommendations_per_user",
        F.try_divide(F.col("total_recommendations").cast("double"), F.col("total_users").cast("double")),
    )


def served_users(served: DataFrame) -> DataFrame:
    """Distinct members with at least one stored list."""
    return served.select("user_id").distinct()


def enrich(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Entries with catalogue title and genres; uncatalogued movies are skipped, ranks kept."""
    return entries.join(movies.select("movie_id", "title", "genres"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "genres", "score"
    )


def exclude_seen(entries: DataFrame, clean: DataFrame, k: int | None = 10) -> DataFrame:
    """Drop entries the member has rated, re-rank in list order and keep ``k``."""
    unseen = entries.join(clean.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    return rerank(unseen, ["rank"], k).select("user_id", "rank", "movie_id", "score")


def diversify(entries: DataFrame, movies: DataFrame, cap: int = 3, k: int = 10) -> DataFrame:
    """Demote entries beyond ``cap`` per leading genre, then keep the ``k`` best.

    An entry is demoted when at least ``cap`` earlier entries share its
    non-NULL first genre; kept entries come first, each group in list order.
    """
    tagged = entries.join(first_genre(movies), "movie_id", "left")
    same_genre = Window.partitionBy("user_id", "first_genre").orderBy("rank")
    demoted = F.col("first_genre").isNotNull() & (F.row_number().over(same_genre) > cap)
    marked = tagged.withColumn("demoted", demoted)
    return rerank(marked, [F.col("demoted").asc(), F.col("rank").asc()], k).select(
        "user_id", "rank", "movie_id", "score", "first_genre"
    )


def recency_decay(entries: DataFrame, movies: DataFrame, ref_year: int = 2026, rate: float = 0.1) -> DataFrame:
    """Discount scores by ``exp(-rate * age)``; unknown years keep their score. Re-ranked, no cut."""
    years = movies_with_year(movies).select("movie_id", "release_year")
    age = F.greatest(F.lit(ref_year) - F.col("release_year"), F.lit(0))
    score = F.col("score").cast("double")
    adjusted = F.when(F.col("release_year").isNull(), score).otherwise(score * F.exp(-F.lit(rate) * age))
    out = entries.join(years, "movie_id", "left").select("user_id", "movie_id", score.alias("score"), adjusted.alias("adjusted_score"))
    return rerank(out, [F.desc("adjusted_score"), F.asc("movie_id")]).select(
        "user_id", "rank", "movie_id", "score", "adjusted_score"
    )


def filter_item_age(entries: DataFrame, movies: DataFrame, ref_year: int = 2026, max_age: int = 10, k: int = 10) -> DataFrame:
    """Keep entries of movies at most ``max_age`` years old (unknown years dropped), then ``k``."""
    recent = movies_with_year(movies).where(F.lit(ref_year) - F.col("release_year") <= max_age)
    kept = entries.join(recent.select("movie_id", "release_year"), "movie_id")
    return rerank(kept, ["rank"], k).select("user_id", "rank", "movie_id", "score", "release_year")


def allowed_for_age(entries: DataFrame, age_limits: DataFrame, members: DataFrame) -> DataFrame:
    """Entries the member is old enough to watch; no limit or a zero limit is open to all."""
    limits = age_limits.select("movie_id", "min_age")
    ages = members.select("user_id", "age")
    joined = entries.join(limits, "movie_id", "left").join(ages, "user_id", "left")
    allowed = (
        F.col("min_age").isNull()
        | (F.col("min_age") == 0)
        | (F.col("age").isNotNull() & (F.col("age") >= F.col("min_age")))
    )
    return joined.where(allowed).drop("min_age", "age")


def filter_restricted(entries: DataFrame, age_limits: DataFrame, members: DataFrame) -> DataFrame:
    """Remove entries the member is too young for and re-rank in list order (no cut)."""
    kept = allowed_for_age(entries, age_limits, members)
    return rerank(kept, ["rank"]).select("user_id", "rank", "movie_id", "score")


def filter_genre(entries: DataFrame, movies: DataFrame, genres: list[str], k: int = 10) -> DataFrame:
    """Keep entries whose movie has one of ``genres`` (trimmed, case-insensitive), then ``k``."""
    wanted = [g.strip().lower() for g in genres]
    matching = movie_genres(movies).where(F.col("genre").isin(wanted)).select("movie_id").distinct()
    kept = entries.join(matching, "movie_id", "left_semi")
    return rerank(kept, ["rank"], k).select("user_id", "rank", "movie_id", "score")


def paginate(entries: DataFrame, page: int = 2, size: int = 5) -> DataFrame:
    """One page of every member's list, ranks unchanged."""
    first = (page - 1) * size + 1
    return entries.where(F.col("rank").between(first, page * size)).select("user_id", "rank", "movie_id", "score")


def personalize(entries: DataFrame, preferences: DataFrame, movies: DataFrame, boost: float = 0.1) -> DataFrame:
    """Boost entries by the genres they share with the member's preferences and re-rank.

    ``adjusted_score = score * (1 + boost * overlap)``. Members without
    preferences, or with an empty set, and uncatalogued movies drop out.
    """
    prefs = preferences.where(F.size("genres") > 0).select("user_id", F.col("genres").alias("preferred"))
    tokens = movies.select("movie_id", F.coalesce(genre_tokens(F.col("genres")), F.array().cast("array<string>")).alias("tokens"))
    overlap = F.size(F.array_intersect("tokens", F.transform("preferred", normalized_genre)))
    score = F.col("score").cast("double")
    scored = entries.join(tokens, "movie_id").join(prefs, "user_id").select(
        "user_id", "movie_id", score.alias("score"), (score * (F.lit(1.0) + F.lit(boost) * overlap)).alias("adjusted_score")
    )
    return rerank(scored, [F.desc("adjusted_score"), F.asc("movie_id")]).select(
        "user_id", "rank", "movie_id", "score", "adjusted_score"
    )


def requested_members(requests: DataFrame, endpoint: str = "/recommendations") -> DataFrame:
    """Distinct members requested through ``endpoint``."""
    return requests.where((F.col("endpoint") == endpoint) & F.col("user_id").isNotNull()).select("user_id").distinct()


def lookup_lists(requested: DataFrame, served: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` current entries for each requested member; unknown members get []."""
    firsts = current_lists(served).where(F.col("rank") <= n).join(requested, "user_id", "left_semi")
    nested = nest_entries(firsts)
    return requested.join(nested, "user_id", "left").select(
        "user_id", F.coalesce("recommendations", empty_entries()).alias("recommendations")
    )


def version_changes(served: DataFrame, older: str, newer: str, k: int = 10) -> DataFrame:
    """How many top-k movies the newer list version kept, added and dropped per member."""
    versions = served.where(F.col("model_version").isin(older, newer))
    both = versions.groupBy("user_id").agg(F.count_distinct("model_version").alias("n")).where("n = 2").select("user_id")
    tops = ranked_list_entries(versions, ["user_id", "model_version"]).where(F.col("rank") <= k)
    per_movie = tops.groupBy("user_id", "movie_id").agg(
        F.max(F.col("model_version") == older).alias("in_old"), F.max(F.col("model_version") == newer).alias("in_new")
    )
    counts = per_movie.groupBy("user_id").agg(
        F.count_if(F.col("in_old") & F.col("in_new")).alias("kept"),
        F.count_if(~F.col("in_old") & F.col("in_new")).alias("added"),
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("dropped"),
    )
    joined = both.join(counts, "user_id", "left").na.fill(0, ["kept", "added", "dropped"])
    union_size = (F.col("kept") + F.col("added") + F.col("dropped")).cast("double")
    return joined.select(
        "user_id",
        F.col("kept").cast("int").alias("kept"),
        F.col("added").cast("int").alias("added"),
        F.col("dropped").cast("int").alias("dropped"),
        (F.col("kept") / F.nullif(union_size, F.lit(0.0))).alias("jaccard"),
    )


def release_year_mix(entries: DataFrame, movies: DataFrame, ref_year: int = 2026, recent: int = 5, k: int = 10) -> DataFrame:
    """What the top-k entries promote by release year: entries, members reached, share, recency."""
    years = movies_with_year(movies).where(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    per_year = (
        entries.where(F.col("rank") <= k)
        .join(years, "movie_id")
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("user_id").alias("users"))
    )
    # One row per release year, so this window covers a catalogue-bounded set of rows.
    total = F.sum("entries").over(Window.partitionBy())
    return per_year.select(
        "release_year",
        "entries",
        "users",
        (F.col("entries") / total).alias("share"),
        ((F.lit(ref_year) - F.col("release_year")) < recent).alias("is_recent"),
    )


def watched_from_lists(served: DataFrame, views: DataFrame, k: int = 10) -> DataFrame:
    """Per model version, what members watched of each list's top ``k`` while it was shown.

    A list is shown from its generated_at until the member's next list.
    Repeated views count once, and lists without entries only end the list
    before them. Each view meets the one list it falls under.
    """
    following = Window.partitionBy("user_id").orderBy("generated_at", "model_version")
    best_first = F.array_sort(F.filter("recommendations", lambda e: e["movie_id"].isNotNull()), by_score_then_movie)
    top = F.slice(F.array_distinct(F.transform(best_first, lambda e: e["movie_id"])), 1, k)
    shown = served.select(
        F.col("user_id").alias("member"), "model_version", "generated_at", F.lead("generated_at").over(following).alias("until"), top.alias("top")
    ).where(F.size("top") > 0)
    live = (
        (F.col("member") == F.col("user_id"))
        & (F.col("watched_at") >= F.col("generated_at"))
        & (F.col("until").isNull() | (F.col("watched_at") < F.col("until")))
    )
    listed = F.array_contains("top", F.col("movie_id"))
    seconds = F.coalesce("watched_s", F.lit(0))
    per_list = (
        shown.join(views.distinct(), live, "left")
        .groupBy("member", "model_version", "generated_at")
        .agg(
            F.count_distinct(F.when(listed, F.col("movie_id"))).alias("watched"),
            F.sum(F.when(listed, seconds).otherwise(0)).alias("listed_s"),
            F.sum(seconds).alias("all_s"),
        )
    )
    return per_list.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("lists"),
        (F.avg("watched") / k).alias("precision_at_k"),
        F.avg((F.col("watched") > 0).cast("int")).alias("hit_share"),
        F.try_divide(F.sum("listed_s"), F.sum("all_s")).alias("watch_time_share"),
    )
