"""Export format conventions, defined independently of the library so that tests catch errors in its constants."""

# Strings that are parsed as null.
NULL_MARKERS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Unicode White_Space characters: those matching str.isspace(), excluding the four ASCII separators.
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

# Raw outcome codes mapped to their canonical names.
OUTCOME_NAMES = {
    "EXPIRY": "DEATH",
    "DISCHARGE": "DISCHARGED",
    "DAMA": "LEFT_AGAINST_ADVICE",
    "LAMA": "LEFT_AGAINST_ADVICE",
}

# Header aliases for each column, in order of precedence.
COLUMN_ALIASES = {
    "hypertension": ("hipertension",),
    "d_o_a": ("doa", "date_of_admission", "admission_date"),
    "d_o_d": ("dod", "date_of_discharge", "discharge_date"),
    "duration_of_stay": ("duration",),
    "duration_of_intensive_unit_stay": ("icu_stay", "icu_days"),
    "outcome": ("disposition",),
}
