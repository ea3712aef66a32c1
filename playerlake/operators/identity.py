"""Identity resolution: identifier combinations, the device identity map,
install id resolution, first links and registration origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlake.functions.columns import account_id, is_deposit, is_missing_id, money_sum0
from playerlake.operators.graphs import connected

COMBO_COLUMNS = ("idfv", "user_id", "idfa", "android_id", "install_id", "synthetic_id")
ID_TYPES = ("user_id", "idfa", "android_id", "install_id", "synthetic_id")


def identifier_combos(events: DataFrame, columns: Sequence[str] = COMBO_COLUMNS,
                      placeholder: str = "N/A") -> DataFrame:
    """First-seen time of each distinct identifier tuple; nulls become a placeholder."""
    cols = [F.coalesce(F.col(c), F.lit(placeholder)).alias(c) for c in columns]
    return events.select(*cols, "event_time").groupBy(*columns).agg(
        F.min("event_time").alias("first_seen"))


def identity_pairs(events: DataFrame, id_types: Sequence[str] = ID_TYPES) -> DataFrame:
    """Unpivot each event into (idfv, id, id_type, event_time), skipping missing ids."""
    ev = events.filter(~is_missing_id("idfv"))
    pairs = F.array(*[F.struct(F.col(t).alias("id"), F.lit(t).alias("id_type")) for t in id_types])
    x = ev.select("idfv", "event_time", F.explode(pairs).alias("_p"))
    return x.select("idfv", F.col("_p.id").alias("id"), F.col("_p.id_type").alias("id_type"),
                    "event_time").filter(~is_missing_id("id"))


def identity_map(events: DataFrame, id_types: Sequence[str] = ID_TYPES) -> DataFrame:
    """Device identity map: each (idfv, id, id_type) with the time first seen.

    Partial aggregation before the shuffle keeps a hot device cheap.
    """
    return identity_pairs(events, id_types).groupBy("idfv", "id", "id_type").agg(
        F.min("event_time").alias("first_seen"))


def merge_first_seen(target: DataFrame, batch_map: DataFrame) -> DataFrame:
    """Incremental map refresh: new pairs are added, and a pair seen earlier in
    the batch lowers its first_seen. Equals a full rebuild over both inputs."""
    keys = ["idfv", "id", "id_type"]
    return target.select(*keys, "first_seen").unionByName(batch_map.select(*keys, "first_seen")) \
        .groupBy(*keys).agg(F.min("first_seen").alias("first_seen"))


def _best_device(candidates: DataFrame, key: str) -> DataFrame:
    """Per lookup key, the device first seen earliest, then the smallest idfv."""
    return candidates.groupBy(key).agg(
        F.min(F.struct("first_seen", "idfv")).alias("_best")
    ).select(key, F.col("_best.idfv").alias("_device"))


def resolve_ids(installs: DataFrame, id_map: DataFrame, resolved: DataFrame | None = None,
                keep_columns: bool = False) -> DataFrame:
    """Give each install the app's own device id (``synthetic_id``).

    Step 1 (advertising): an iOS install's idfa equals a map id of type idfa.
    Step 2 (vendor): an iOS install's idfv equals a map device; an Android
    install's android_id equals a map id of type android_id. The first step
    that matches wins; several candidate devices go to the earliest first
    seen, then the smallest idfv. Each lookup is reduced to one row per id
    before it is joined, so the installs are read once and never multiplied.
    ``resolved`` (feed_row_id, synthetic_id, matched_by) rows are kept as they
    are and not looked up again.
    """
    base = installs
    if resolved is not None:
        base = base.join(resolved.select("feed_row_id"), "feed_row_id", "left_anti")
    plat = F.lower(F.col("platform"))
    by_idfa = _best_device(id_map.filter(F.col("id_type") == "idfa")
                           .select(F.col("id").alias("_k"), "idfv", "first_seen"), "_k") \
        .select(F.col("_k").alias("_ka"), F.col("_device").alias("_adv"))
    by_android = _best_device(id_map.filter(F.col("id_type") == "android_id")
                              .select(F.col("id").alias("_k"), "idfv", "first_seen"), "_k") \
        .select(F.col("_k").alias("_kd"), F.col("_device").alias("_ven_and"))
    devices = id_map.select(F.col("idfv").alias("_kv")).distinct().withColumn("_ven_ios", F.col("_kv"))
    out = (base.join(by_idfa, (plat == "ios") & (F.col("idfa") == F.col("_ka")), "left")
           .join(devices, (plat == "ios") & (F.col("idfv") == F.col("_kv")), "left")
           .join(by_android, (plat == "android") & (F.col("android_id") == F.col("_kd")), "left"))
    ven = F.coalesce("_ven_ios", "_ven_and")
    keep = [c for c in installs.columns if c not in ("synthetic_id", "matched_by")] if keep_columns else ["feed_row_id"]
    out = out.select(*keep, F.coalesce("_adv", ven).alias("synthetic_id"),
                     F.when(F.col("_adv").isNotNull(), "advertising").when(ven.isNotNull(), "vendor").alias("matched_by"))
    if resolved is not None and not keep_columns:
        out = out.unionByName(resolved.select("feed_row_id", "synthetic_id", "matched_by"))
    return out


def first_links(events: DataFrame) -> DataFrame:
    """First account seen on each device and first device seen for each account.

    Ties at the same first time go to the smallest linked value. Both are
    aggregates (min of a struct), which combine map-side before the shuffle.
    """
    ev = events.filter(F.col("idfv").isNotNull()).select(
        "idfv", account_id("user_id").alias("acct"), "event_time").filter(F.col("acct").isNotNull())
    du = ev.groupBy("idfv").agg(F.min(F.struct("event_time", "acct")).alias("_f")).select(
        F.lit("device_user").alias("link_kind"), F.col("idfv").alias("subject"),
        F.col("_f.acct").alias("linked"), F.col("_f.event_time").alias("first_seen"))
    ud = ev.groupBy("acct").agg(F.min(F.struct("event_time", "idfv")).alias("_f")).select(
        F.lit("user_device").alias("link_kind"), F.col("acct").alias("subject"),
        F.col("_f.idfv").alias("linked"), F.col("_f.event_time").alias("first_seen"))
    return du.unionByName(ud)


def registration_origin(players: DataFrame, logins: DataFrame, app_platform_min: int = 3) -> DataFrame:
    """App or web signup from the first login (ties: highest platform id)."""
    first = logins.groupBy("user_id").agg(
        F.min(F.struct(F.col("activity_date"), (-F.col("platform_id")).alias("np"))).alias("_f")
    ).select("user_id", F.col("_f.activity_date").alias("_first_at"),
             (-F.col("_f.np")).alias("first_login_platform"))
    p = players.select("user_id", "createdate").join(first, "user_id", "left")
    is_app = ((F.col("first_login_platform") >= app_platform_min)
              & (F.to_date("_first_at") == F.to_date("createdate")))
    return p.select("user_id", "createdate", F.col("first_login_platform").cast("int"),
                    F.when(is_app, "app").otherwise("web").alias("origin"))


def ranked_within(df: DataFrame, partition: Sequence[str], order: Sequence,
                  bucket: Sequence) -> DataFrame:
    """Exact ``row_number`` over ``partition`` ordered by ``order``, skew-safe.

    Rows are numbered inside (partition, bucket) and offset by the row count of
    earlier buckets of the same partition. ``bucket`` must be a coarsening of
    the leading sort keys (for example class and day of a timestamp), so one
    hot partition value is spread over many tasks. Adds ``_rank``.
    """
    bnames = [f"_bk{i}" for i in range(len(bucket))]
    d = df
    for n, b in zip(bnames, bucket):
        d = d.withColumn(n, b)
    part = list(partition)
    w_in = Window.partitionBy(*part, *bnames).orderBy(*order)
    d = d.withColumn("_rn_in", F.row_number().over(w_in))
    counts = d.groupBy(*part, *bnames).agg(F.count("*").alias("_n"))
    w_b = Window.partitionBy(*part).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_b), F.lit(0))).drop("_n")
    keys = part + bnames
    counts = counts.select(*[F.col(c).alias(f"_c{c}") for c in keys], "_off")
    cond = [d[c].eqNullSafe(counts[f"_c{c}"]) for c in keys]
    d = d.join(counts, cond, "inner").drop(*[f"_c{c}" for c in keys])
    return d.withColumn("_rank", (F.col("_rn_in") + F.col("_off")).cast("int")).drop(
        "_rn_in", "_off", *bnames)


#: What the catalog knows of a device.
HARDWARE = ("release_date", "brand", "category", "cpu_speed", "display_resolution", "display_diagonal_mm")


def model_keys(name: str) -> Column:
    """The spellings to compare of a model name or code: without case, spaces and signs, whole and without its first word (often the brand)."""
    plain = lambda c: F.regexp_replace(F.lower(c), "[^a-z0-9,]", "")
    words = F.regexp_replace(F.trim(name), r"^\S+\s+", "")
    return F.array_distinct(F.filter(F.array(plain(F.col(name)), plain(words)), lambda k: k != ""))


def enrich_hardware(models: DataFrame, catalog: DataFrame, max_trim: int = 2, min_length: int = 4) -> DataFrame:
    """Hardware attributes per distinct ``device_model``.

    Catalog entries are found by any of their codes; of entries that share a code the earliest release counts. A model matches as
    it is, else with one and then two characters fewer at its end (regional variants), but never on fewer than ``min_length``
    characters then. Each attribute comes from the closest match that knows it; models without a match keep nulls.
    """
    entries = catalog.withColumn("release_date", F.try_to_timestamp(F.concat(F.lit("01 "), "released"), F.lit("dd yyyy MMM")).cast("date"))
    codes = [entries.select(F.explode(model_keys(c)).alias("key"), "catalog_id", *HARDWARE) for c in ("model_code", "code_name", "oem_id")]
    known = codes[0].unionByName(codes[1]).unionByName(codes[2]).groupBy("key").agg(
        F.min_by(F.struct(*HARDWARE), F.struct(F.col("release_date").isNull(), "release_date", "catalog_id")).alias("found"))
    seen = models.select("device_model").filter("device_model is not null").distinct()
    tries = F.explode_outer(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_trim)), lambda cut: F.transform(
        model_keys("device_model"), lambda k, i: F.struct((cut * 2 + i).alias("step"), F.when(
            (cut == 0) | (F.length(k) - cut >= min_length), F.substring(k, F.lit(1), F.length(k) - cut)).alias("key"))))))
    matched = seen.select("device_model", tries.alias("t")).select("device_model", "t.*").join(known, "key", "left")
    return matched.groupBy("device_model").agg(*[F.min_by(f"found.{a}", F.when(F.col(f"found.{a}").isNotNull(), F.col("step"))).alias(a) for a in HARDWARE])


def first_resolvable(touches: DataFrame, id_map: DataFrame, retry_days: int = 15) -> DataFrame:
    """``touches`` with ``synthetic_id``, ``resolved_by`` and ``resolved_on``, as daily runs would have resolved them.

    ``touches`` has platform, id1, id2 and click_day. A run tries the touches of its day and of the
    ``retry_days`` before it against the pairs seen by then; the first run that finds a device decides, and in it the
    advertising id before the vendor id. As the earliest device of an id is both the first to be found
    and the one that wins, one lookup per id stands for all runs, and pairs seen later change nothing.
    """
    seen = F.struct("first_seen", "idfv")
    by_id = id_map.filter(F.col("id_type").isin("idfa", "android_id")).groupBy("id_type", "id").agg(F.min(seen).alias("found"))
    devices = id_map.groupBy("idfv").agg(F.min(seen).alias("found")).select(F.lit("idfv").alias("id_type"), F.col("idfv").alias("id"), "found")
    known = by_id.unionByName(devices).select(F.concat_ws(":", "id_type", "id").alias("known"), F.to_date("found.first_seen").alias("since"), F.col("found.idfv").alias("device"))

    def found(rows: DataFrame, key: Column, name: str) -> DataFrame:
        return rows.withColumn("_key", key).join(known.select(F.col("known").alias("_key"), F.col("since").alias(f"_{name}_since"), F.col("device").alias(f"_{name}")),
                                                 "_key", "left").drop("_key")

    ios, android = (F.lower("platform") == p for p in ("ios", "android"))
    rows = found(touches, F.when(ios, F.concat(F.lit("idfa:"), "id1")), "advertising")
    rows = found(rows, F.when(ios, F.concat(F.lit("idfv:"), "id2")).when(android, F.concat(F.lit("android_id:"), "id2")), "vendor")
    tries = [F.when(F.col(f"_{name}").isNotNull(), F.struct(F.greatest("click_day", f"_{name}_since").alias("day"), F.lit(name).alias("by"), F.col(f"_{name}").alias("device")))
             for name in ("advertising", "vendor")]
    first = F.least(*tries)  # 'advertising' sorts before 'vendor' on the same day
    first = F.when(first["day"] <= F.date_add("click_day", retry_days), first)
    return rows.select(*touches.columns, first["device"].alias("synthetic_id"), first["by"].alias("resolved_by"), first["day"].alias("resolved_on"))


def linked_accounts(id_map: DataFrame, players: DataFrame, ledger: DataFrame, max_accounts: int = 20) -> DataFrame:
    """Groups of two and more accounts that a chain of shared devices connects, with what their members deposited.

    A device of more than ``max_accounts`` accounts is a test or public one and connects nobody.
    """
    used = id_map.filter(F.col("id_type") == "user_id").select(F.upper("idfv").alias("device"), F.trim("id").try_cast("bigint").alias("user_id"))
    used = used.distinct().join(players.select("user_id"), "user_id", "left_semi")
    sizes = used.groupBy("device").agg(F.count("*").alias("n"), F.min("user_id").alias("first")).filter(F.col("n").between(2, max_accounts))
    shared = used.join(sizes, "device").select("device", "user_id", "first")
    groups = connected(shared.select(F.col("user_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "user_id")
    devices = shared.select("device", F.col("first").alias("user_id")).distinct().join(groups, "user_id").groupBy("group_id").agg(F.count("*").alias("devices"))
    paid = ledger.filter(is_deposit()).groupBy("user_id").agg(F.sum("amount").alias("paid"))
    members = groups.join(players.select("user_id", "user_banned"), "user_id").join(paid, "user_id", "left")
    totals = members.groupBy("group_id").agg(F.count("*").alias("accounts"), F.count_if(F.col("user_banned") == 1).alias("banned"), money_sum0(F.col("paid")).alias("deposits"))
    return groups.join(totals.join(devices, "group_id"), "group_id").select("user_id", "group_id", "accounts", "devices", "banned", "deposits")
