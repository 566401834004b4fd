"""Delivered catalog files: typing, rule checks, insert-if-absent loads and load reports.

File rows arrive as text with their file name and line number (``line_no`` 2 is the
first data row). Missing-value tokens become NULL, other text is kept untrimmed,
lists are split on exactly comma-space, and each row gets the sorted names of the
columns whose rules it breaks. Among valid rows the first per key in
(file_name, line_no) order is the candidate; keys already stored are never
changed (first write wins), so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.text import bool_word, null_tokens, number, split_list, text_length
from pricelake.operators.merge import insert_if_absent
from pricelake.schemas import CARD, CARD_PRINTING, TableSpec
from pricelake.session import work_dir
from pricelake.sources.price_store import append_new, path_exists
from pricelake.sources.tables import Tables

LINE = ["file_name", "line_no"]
PRINTING_NUMBERS = ("image_rotation_degrees", "tcgplayer_id")


def _violations(checks: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def _limit_checks(spec: TableSpec, text: dict[str, Column]) -> list[tuple[str, Column]]:
    return [(c, text_length(text[c]) > F.lit(n)) for c, n in spec.limits.items()]


def typed_card_rows(rows: DataFrame) -> DataFrame:
    """Card file rows typed, with ``violations``; repeated keys are not violations here."""
    text = {c: null_tokens(F.col(c)) for c in CARD.columns}
    pitch = number(text["pitch"])
    checks = [(c, text[c].isNull()) for c in CARD.required]
    checks += _limit_checks(CARD, text)
    checks += [("pitch", text["pitch"].isNotNull() & pitch.isNull())]
    typed = {
        **text,
        "pitch": pitch,
        "types": split_list(text["types"]),
    }
    return rows.select(
        *LINE, *[typed[c].alias(c) for c in CARD.columns], _violations(checks).alias("violations")
    )


def typed_printing_rows(rows: DataFrame) -> DataFrame:
    """Printing file rows typed, with ``violations`` (foreign keys are not checked here)."""
    text = {c: null_tokens(F.col(c)) for c in CARD_PRINTING.columns}
    slot = bool_word(text["expansion_slot"])
    nums = {c: number(text[c]) for c in PRINTING_NUMBERS}
    checks = [("unique_id", text["unique_id"].isNull()), ("expansion_slot", slot.isNull())]
    checks += _limit_checks(CARD_PRINTING, text)
    checks += [(c, text[c].isNotNull() & nums[c].isNull()) for c in PRINTING_NUMBERS]
    typed = {
        **text,
        **nums,
        "expansion_slot": slot,
        "art_variations": split_list(text["art_variations"]),
    }
    return rows.select(
        *LINE,
        *[typed[c].alias(c) for c in CARD_PRINTING.columns],
        _violations(checks).alias("violations"),
    )


def with_card_key_check(typed: DataFrame, card_keys: DataFrame) -> DataFrame:
    """Add ``card_unique_id`` to the violations of rows naming no known card.

    ``card_keys`` is one column ``unique_id``; it is made distinct before the join.
    """
    known = card_keys.select(F.col("unique_id").alias("_card")).distinct().withColumn("_known", F.lit(True))
    joined = typed.join(known, typed["card_unique_id"] == known["_card"], "left")
    bad = F.col("card_unique_id").isNotNull() & F.col("_known").isNull()
    return joined.withColumn(
        "violations",
        F.when(bad, F.array_sort(F.array_union("violations", F.array(F.lit("card_unique_id"))))).otherwise(
            F.col("violations")
        ),
    ).drop("_card", "_known")


def classify(typed: DataFrame, stored: DataFrame, key: str = "unique_id") -> DataFrame:
    """Add ``status``: invalid, existing (key stored before), inserted (first valid
    row of a new key) or repeated (a later valid row of a new key)."""
    valid = F.size("violations") == 0
    first = (
        typed.filter(valid)
        .groupBy(key)
        .agg(F.min(F.struct(*LINE)).alias("_first"))
    )
    stored_keys = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    out = typed.join(first, key, "left").join(stored_keys, key, "left")
    status = (
        F.when(~valid, "invalid")
        .when(F.col("_stored"), "existing")
        .when(F.struct(*LINE) == F.col("_first"), "inserted")
        .otherwise("repeated")
    )
    return out.withColumn("status", status).drop("_first", "_stored")


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid rows with a readable reason (the broken columns)."""
    return classified.filter(F.col("status") == "invalid").withColumn(
        "reason", F.concat(F.lit("invalid: "), F.array_join("violations", ", "))
    )


def cards_after_load(stored_cards: DataFrame, card_rows: DataFrame) -> DataFrame:
    """The card table after loading the delivered card rows (mode skip)."""
    typed = typed_card_rows(card_rows)
    new = classify(typed, stored_cards).filter(F.col("status") == "inserted")
    return insert_if_absent(stored_cards, new.select(*CARD.columns), CARD.key)


def classified_printings(
    stored_printings: DataFrame, printing_rows: DataFrame, cards: DataFrame
) -> DataFrame:
    typed = with_card_key_check(typed_printing_rows(printing_rows), cards.select("unique_id"))
    return classify(typed, stored_printings)


def printings_after_load(
    stored_printings: DataFrame, printing_rows: DataFrame, cards: DataFrame
) -> DataFrame:
    """The printing table after loading delivered printing rows; ``cards`` is the
    card table after its own load (cards are loaded first)."""
    new = classified_printings(stored_printings, printing_rows, cards).filter(
        F.col("status") == "inserted"
    )
    return insert_if_absent(stored_printings, new.select(*CARD_PRINTING.columns), CARD_PRINTING.key)


def load_report(
    card_rows: DataFrame,
    printing_rows: DataFrame,
    stored_cards: DataFrame,
    stored_printings: DataFrame,
) -> DataFrame:
    """Per delivered file: rows, invalid, inserted, existing, repeated."""
    cards_status = classify(typed_card_rows(card_rows), stored_cards)
    new_cards = cards_status.filter(F.col("status") == "inserted").select(*CARD.columns)
    cards = insert_if_absent(stored_cards, new_cards, CARD.key)
    printing_status = classified_printings(stored_printings, printing_rows, cards)

    def per_file(df: DataFrame, table: str) -> DataFrame:
        counts = [
            F.count(F.when(F.col("status") == s, 1)).alias(s)
            for s in ("invalid", "inserted", "existing", "repeated")
        ]
        return df.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), *counts).select(
            F.lit(table).alias("table_name"), "file_name", "rows", "invalid", "inserted", "existing", "repeated"
        )

    return per_file(cards_status, "card_file_rows").unionByName(
        per_file(printing_status, "printing_file_rows")
    )


def conflicts(card_rows: DataFrame, stored_cards: DataFrame) -> DataFrame:
    """Delivered card rows of stored keys whose typed values differ from the stored card."""
    return _differences(typed_card_rows(card_rows), stored_cards, CARD)


def printing_differences(printing_rows: DataFrame, stored_printings: DataFrame) -> DataFrame:
    """Delivered printing rows of stored keys whose typed values differ from the stored printing."""
    return _differences(typed_printing_rows(printing_rows), stored_printings, CARD_PRINTING)


def _differences(typed: DataFrame, stored_rows: DataFrame, spec: TableSpec) -> DataFrame:
    compared = [c for c in spec.columns if c != "unique_id"]
    stored = stored_rows.select("unique_id", *[F.col(c).alias(f"_s_{c}") for c in compared])
    joined = typed.join(stored, "unique_id")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in compared])
    )
    return (
        joined.select(*LINE, "unique_id", F.array_sort(differing).alias("columns"))
        .filter(F.size("columns") > 0)
    )


def key_violations(card_rows: DataFrame, printing_rows: DataFrame) -> DataFrame:
    def dup(df: DataFrame, table: str) -> DataFrame:
        return (
            df.select(null_tokens(F.col("unique_id")).alias("unique_id"))
            .groupBy("unique_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("unique_id").isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), "unique_id", "rows")
        )

    return dup(card_rows, "card_file_rows").unionByName(dup(printing_rows, "printing_file_rows"))


def _exploded_checks(df: DataFrame, table: str, items: list[Column]) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), *LINE, F.inline(F.array_compact(F.array(*items)))
    )


def missing_required(card_rows: DataFrame, printing_rows: DataFrame) -> DataFrame:
    def missing(df: DataFrame, table: str, required) -> DataFrame:
        items = [
            F.when(null_tokens(F.col(c)).isNull(), F.struct(F.lit(c).alias("column_name")))
            for c in required
        ]
        return _exploded_checks(df, table, items)

    return missing(card_rows, "card_file_rows", CARD.required).unionByName(
        missing(printing_rows, "printing_file_rows", CARD_PRINTING.required)
    )


def over_limits(card_rows: DataFrame, printing_rows: DataFrame) -> DataFrame:
    def over(df: DataFrame, table: str, spec: TableSpec) -> DataFrame:
        items = []
        for c, n in spec.limits.items():
            length = text_length(null_tokens(F.col(c)))
            items.append(
                F.when(
                    length > F.lit(n),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        length.cast("int").alias("length"),
                        F.lit(n).alias("limit"),
                    ),
                )
            )
        return _exploded_checks(df, table, items)

    return over(card_rows, "card_file_rows", CARD).unionByName(
        over(printing_rows, "printing_file_rows", CARD_PRINTING)
    )


def unknown_card_keys(printing_rows: DataFrame, cards: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Printing rows naming a card key that is neither stored nor delivered."""
    known = cards.select("unique_id").unionByName(
        card_rows.select(null_tokens(F.col("unique_id")).alias("unique_id")).filter(
            F.col("unique_id").isNotNull()
        )
    ).distinct()
    refs = printing_rows.select(*LINE, null_tokens(F.col("card_unique_id")).alias("card_unique_id")).filter(
        F.col("card_unique_id").isNotNull()
    )
    return refs.join(known, refs["card_unique_id"] == known["unique_id"], "left_anti")


def content_versions(stored_cards: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Every version of each card's content: the stored row first, then valid delivered rows
    in (file_name, line_no) order. Rows that repeat the content before them start none."""
    content = F.struct(*(c for c in CARD.columns if c != "unique_id"))
    delivered = typed_card_rows(card_rows).filter(F.size("violations") == 0).drop("violations")
    states = stored_cards.select(*CARD.columns).unionByName(delivered, allowMissingColumns=True)
    in_order = Window.partitionBy("unique_id").orderBy(F.asc_nulls_first("file_name"), "line_no")
    starts = (
        states.withColumn("_before", F.lag(content).over(in_order))
        .filter(~content.eqNullSafe(F.col("_before")))
        .drop("_before")
    )
    return starts.select(
        "unique_id",
        F.row_number().over(in_order).alias("version"),
        *(c for c in CARD.columns if c != "unique_id"),
        *LINE,
        F.lead(F.lit(False), 1, True).over(in_order).alias("current"),
    )


def card_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every card, with the corrections that loads never apply to stored cards."""
    t = Tables(spark, base_dir)
    return content_versions(t.card, t.card_file_rows)


def printing_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered corrections of stored printings that insert-if-absent never applies."""
    t = Tables(spark, base_dir)
    return printing_differences(t.printing_file_rows, t.card_printing)


def parse_card_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered card row typed, with the rules it breaks."""
    return typed_card_rows(Tables(spark, base_dir).card_file_rows)


def parse_printing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered printing row typed, with the rules it breaks."""
    return typed_printing_rows(Tables(spark, base_dir).printing_file_rows)


def ingest_card_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the delivered card files into a copy of the card table (mode skip); invalid rows
    go to a quarantine beside it. Returns the loaded table."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "cards")
    t.card.select(*CARD.columns).write.parquet(f"{root}/{CARD.name}")
    load_cards(spark, root, t.card_file_rows, "skip", f"{root}/quarantine")
    return _table(spark, f"{root}/{CARD.name}", CARD)


def ingest_printing_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the delivered card files, then the printing files, into copies of their tables
    (mode skip); returns the loaded printing table."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "printings")
    t.card.select(*CARD.columns).write.parquet(f"{root}/{CARD.name}")
    t.card_printing.select(*CARD_PRINTING.columns).write.parquet(f"{root}/{CARD_PRINTING.name}")
    load_catalog_files(spark, root, t.card_file_rows, t.printing_file_rows, "skip", f"{root}/quarantine")
    return _table(spark, f"{root}/{CARD_PRINTING.name}", CARD_PRINTING)


def catalog_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounting of every delivered catalog file."""
    t = Tables(spark, base_dir)
    return load_report(t.card_file_rows, t.printing_file_rows, t.card, t.card_printing)


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered corrections of stored cards that insert-if-absent never applies."""
    t = Tables(spark, base_dir)
    return conflicts(t.card_file_rows, t.card)


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing or repeated keys in delivered catalog files."""
    t = Tables(spark, base_dir)
    return key_violations(t.card_file_rows, t.printing_file_rows)


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered catalog rows with a missing required value."""
    t = Tables(spark, base_dir)
    return missing_required(t.card_file_rows, t.printing_file_rows)


def check_text_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered catalog values longer than their column limit."""
    t = Tables(spark, base_dir)
    return over_limits(t.card_file_rows, t.printing_file_rows)


def check_card_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered printings whose card key names no stored or delivered card."""
    t = Tables(spark, base_dir)
    return unknown_card_keys(t.printing_file_rows, t.card, t.card_file_rows)


_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS_SQL} THEN NULL ELSE {c} END"


CHECK_PRIMARY_KEYS_SQL = f"""
SELECT 'card_file_rows' AS table_name, {_tok('unique_id')} AS unique_id, count(*) AS rows
FROM card_file_rows GROUP BY 2 HAVING count(*) > 1 OR {_tok('unique_id')} IS NULL
UNION ALL
SELECT 'printing_file_rows', {_tok('unique_id')}, count(*)
FROM printing_file_rows GROUP BY 2 HAVING count(*) > 1 OR {_tok('unique_id')} IS NULL
"""

CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT 'card_file_rows' AS table_name, file_name, line_no, 'unique_id' AS column_name FROM card_file_rows WHERE {_tok('unique_id')} IS NULL
UNION ALL SELECT 'card_file_rows', file_name, line_no, 'name' FROM card_file_rows WHERE {_tok('name')} IS NULL
UNION ALL SELECT 'printing_file_rows', file_name, line_no, 'unique_id' FROM printing_file_rows WHERE {_tok('unique_id')} IS NULL
UNION ALL SELECT 'printing_file_rows', file_name, line_no, 'expansion_slot' FROM printing_file_rows WHERE {_tok('expansion_slot')} IS NULL
"""


def _limit_sql(table: str, spec: TableSpec) -> str:
    parts = []
    for c, n in spec.limits.items():
        length = f"length(rtrim({_tok(c)}, ' '))"
        parts.append(
            f"SELECT '{table}' AS table_name, file_name, line_no, '{c}' AS column_name, "
            f"CAST({length} AS INTEGER) AS length, {n} AS \"limit\" FROM {table} WHERE {length} > {n}"
        )
    return "\nUNION ALL ".join(parts)


CHECK_TEXT_LIMITS_SQL = (
    _limit_sql("card_file_rows", CARD) + "\nUNION ALL " + _limit_sql("printing_file_rows", CARD_PRINTING)
)

CHECK_CARD_FOREIGN_KEYS_SQL = f"""
WITH k AS (SELECT unique_id FROM card UNION SELECT {_tok('unique_id')} FROM card_file_rows)
SELECT file_name, line_no, {_tok('card_unique_id')} AS card_unique_id FROM printing_file_rows
WHERE {_tok('card_unique_id')} IS NOT NULL
  AND {_tok('card_unique_id')} NOT IN (SELECT unique_id FROM k WHERE unique_id IS NOT NULL)
"""


def _table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(path)


def create_catalog_tables(spark: SparkSession, root: str) -> None:
    """Create the card and printing tables under ``root`` when absent; a rerun keeps data."""
    for spec in (CARD, CARD_PRINTING):
        path = f"{root}/{spec.name}"
        if not path_exists(spark, path):
            spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)


def _load_entity(
    classified: DataFrame, spec: TableSpec, table_path: str, quarantine_path: str | None, mode: str
) -> int:
    if mode not in ("fail", "skip"):
        raise ValueError(f"unknown mode {mode!r}")
    # Classified once, before anything is written: the check, the quarantine, the
    # appended rows and the count all read this copy, and the table being appended
    # to is no longer read by the plan.
    classified = classified.checkpoint()
    bad = classified.filter(F.col("status") == "invalid")
    if mode == "fail" and bad.limit(1).count() > 0:
        raise ValueError(f"invalid {spec.name} rows present; nothing written (mode fail)")
    if quarantine_path:
        rejected = quarantine(classified)
        append_new(rejected, quarantine_path, rejected.columns)
    new = classified.filter(F.col("status") == "inserted").select(*spec.columns)
    new.write.mode("append").parquet(table_path)
    return classified.filter(F.col("status") == "inserted").count()


def load_cards(
    spark: SparkSession, root: str, card_rows: DataFrame, mode: str = "fail", quarantine_root: str | None = None
) -> int:
    """Load delivered card rows into the card table under ``root``; returns how many were new."""
    path = f"{root}/{CARD.name}"
    classified = classify(typed_card_rows(card_rows), _table(spark, path, CARD))
    return _load_entity(classified, CARD, path, quarantine_root and f"{quarantine_root}/{CARD.name}", mode)


def load_catalog_files(
    spark: SparkSession,
    root: str,
    card_rows: DataFrame,
    printing_rows: DataFrame,
    mode: str = "fail",
    quarantine_root: str | None = None,
) -> dict[str, int]:
    """Load delivered card rows, then printing rows, into the tables under ``root``.

    Insert-if-absent: only new keys are appended, so a rerun adds nothing. Printing
    rows are checked against the card table as it stands after the card load. In
    mode ``fail`` an invalid row stops the entity's load before anything is written;
    in mode ``skip`` invalid rows go to ``quarantine_root`` with their reason.
    """
    create_catalog_tables(spark, root)
    added_cards = load_cards(spark, root, card_rows, mode, quarantine_root)
    cards = _table(spark, f"{root}/{CARD.name}", CARD)
    printing_path = f"{root}/{CARD_PRINTING.name}"
    printings_classified = classified_printings(
        _table(spark, printing_path, CARD_PRINTING), printing_rows, cards
    )
    added_printings = _load_entity(
        printings_classified,
        CARD_PRINTING,
        printing_path,
        quarantine_root and f"{quarantine_root}/{CARD_PRINTING.name}",
        mode,
    )
    return {CARD.name: added_cards, CARD_PRINTING.name: added_printings}
