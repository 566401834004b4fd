"""Table descriptions: schema, key, required columns, text limits and file headers.

A table is described once here; casts, checks, DDL and the CSV exchange all read
these descriptions instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    headers: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


S, D, B = T.StringType(), T.DoubleType(), T.BooleanType()
STRINGS = T.ArrayType(T.StringType())
PRICE = T.DecimalType(10, 2)

CARD = TableSpec(
    name="card",
    schema=T.StructType(
        [
            T.StructField("unique_id", S),
            T.StructField("name", S),
            T.StructField("color", S),
            T.StructField("pitch", D),
            T.StructField("cost", S),
            T.StructField("power", S),
            T.StructField("defense", S),
            T.StructField("types", STRINGS),
            T.StructField("functional_text", S),
        ]
    ),
    key=("unique_id",),
    required=("unique_id", "name"),
    # Declared text lengths of the stored card table.
    limits={
        "unique_id": 32,
        "name": 64,
        "color": 16,
        "cost": 8,
        "power": 8,
        "defense": 8,
        "functional_text": 1024,
    },
    # Column headers of delivered card files, mapped to stored column names.
    headers={
        "Unique ID": "unique_id",
        "Name": "name",
        "Color": "color",
        "Pitch": "pitch",
        "Cost": "cost",
        "Power": "power",
        "Defense": "defense",
        "Types": "types",
        "Functional Text": "functional_text",
    },
)

CARD_PRINTING = TableSpec(
    name="card_printing",
    schema=T.StructType(
        [
            T.StructField("unique_id", S),
            T.StructField("card_unique_id", S),
            T.StructField("card_id", S),
            T.StructField("set_printing_unique_id", S),
            T.StructField("set_id", S),
            T.StructField("edition", S),
            T.StructField("rarity", S),
            T.StructField("foiling", S),
            T.StructField("art_variations", STRINGS),
            T.StructField("artists", S),
            T.StructField("expansion_slot", B),
            T.StructField("flavor_text", S),
            T.StructField("image_url", S),
            T.StructField("image_rotation_degrees", D),
            T.StructField("tcgplayer_id", D),
        ]
    ),
    key=("unique_id",),
    required=("unique_id", "expansion_slot"),
    # Declared text lengths of the stored printing table.
    limits={
        "unique_id": 32,
        "card_unique_id": 32,
        "card_id": 8,
        "set_printing_unique_id": 32,
        "set_id": 8,
        "edition": 1,
        "rarity": 1,
        "foiling": 1,
        "artists": 64,
        "flavor_text": 512,
        "image_url": 256,
    },
    # Column headers of delivered printing files, mapped to stored column names.
    headers={
        "Unique ID": "unique_id",
        "Card Unique ID": "card_unique_id",
        "Card ID": "card_id",
        "Set Printing Unique ID": "set_printing_unique_id",
        "Set ID": "set_id",
        "Edition": "edition",
        "Rarity": "rarity",
        "Foiling": "foiling",
        "Art Variations": "art_variations",
        "Artists": "artists",
        "Expansion Slot": "expansion_slot",
        "Flavor Text": "flavor_text",
        "Image URL": "image_url",
        "Image Rotation Degrees": "image_rotation_degrees",
        "TCGPlayer ID": "tcgplayer_id",
    },
    defaults={"expansion_slot": False},
)

PRICE_HISTORY = TableSpec(
    name="price_history",
    schema=T.StructType(
        [
            T.StructField("tcgplayer_id", D),
            T.StructField("foiling", S),
            T.StructField("condition", S),
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("price", PRICE),
        ]
    ),
    key=("tcgplayer_id", "foiling", "condition", "snapshot_date"),
    required=("tcgplayer_id", "foiling", "condition", "snapshot_date"),
    limits={"foiling": 1, "condition": 32},
)

TABLES = {t.name: t for t in (CARD, CARD_PRINTING, PRICE_HISTORY)}

PRICE_KEY = list(PRICE_HISTORY.key)
SERIES_KEY = ["tcgplayer_id", "foiling", "condition"]
PAIR_KEY = ["tcgplayer_id", "foiling"]


def spec_for(entity: str) -> TableSpec:
    """The description of a catalog entity ('card' or 'card_printing'); an unknown
    entity is an error rather than a silent no-op."""
    catalog = {CARD.name: CARD, CARD_PRINTING.name: CARD_PRINTING}
    if entity not in catalog:
        raise ValueError(f"unknown catalog entity {entity!r}; expected one of {sorted(catalog)}")
    return catalog[entity]
