"""Column names, table keys and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight model features, in the fixed order every model sees them.
FEATURES = ["odds_numeric", "draw_numeric", "weight_kg", "age", "is_female",
            "recent_wins", "recent_top3", "recent_weighted"]

# Raw text fields of a runner line on a race card.
CARD_TEXT = ["name", "draw", "odds", "weight", "form", "age_sex"]
RESULT_TEXT = ["placement", "rank"]

# Keys that identify one row. Equal keys mean the rows are copies, so
# de-duplicating on the key gives the same rows as de-duplicating on all columns.
HISTORY_ROW_KEY = ["batch_id", "runner_id"]
NEW_CARD_ROW_KEY = ["runner_id"]

# A card in history is one upload of one race; a new race is one race_id.
HISTORY_CARD = ["race_id", "batch_id"]
NEW_RACE = ["race_id"]

# Race types and their profiles: description for reports and favoured draws.
RACE_TYPES = ["PLAT", "ATTELE_AUTOSTART", "ATTELE_VOLTE"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("runner_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("draw", T.StringType()),
    T.StructField("odds", T.StringType()),
    T.StructField("weight", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("age_sex", T.StringType()),
    T.StructField("placement", T.StringType()),
    T.StructField("rank", T.StringType()),
    T.StructField("jockey", T.StringType()),
    T.StructField("source_ts", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])

# Headers of uploaded CSV cards (French, as users export them) and the column each maps to.
CSV_HEADERS = {
    "Nom": "name",
    "Numéro de corde": "draw",
    "Cote": "odds",
    "Poids": "weight",
    "Musique": "form",
    "Âge/Sexe": "age_sex",
    "placement": "placement",
    "rank": "rank",
    "Jockey": "jockey",
    "race_id": "race_id",
}
REQUIRED_CSV_HEADERS = ["Nom", "Numéro de corde", "Cote", "Poids"]
