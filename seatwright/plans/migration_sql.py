"""DuckDB SQL equivalent of the ``migration`` table profile, with one statement per column."""

# Maps each dumped table to its (text columns, non-text columns).
_DUMPED_COLUMNS = {
    "elections": ("", "election_id election_date"),
    "states": ("state_code state_name", "state_id base_seats"),
    "districts": ("district_name", "district_id state_id"),
    "parties": ("party_name", "party_id is_minority display_order"),
    "nominations": (
        "first_name last_name",
        "nomination_id election_id candidate_id birth_year party_id district_id list_state_id "
        "list_position",
    ),
    "votes": (
        "kind",
        "vote_id election_id district_id candidate_id party_id is_invalid",
    ),
    "voters": (
        "first_name last_name address gender",
        "voter_id birth_date district_id first_election last_election last_voted",
    ),
}


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    total_chars_expr = f"coalesce(sum(length({column})), 0)" if is_text else "NULL"
    min_expr, max_expr = (
        ("NULL", "NULL") if is_text else (f"min({column})", f"max({column})")
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                      count(*) FILTER ({column} IS NULL) AS null_count,
                      {total_chars_expr}::BIGINT AS total_chars,
                      {min_expr}::VARCHAR AS min_value, {max_expr}::VARCHAR AS max_value
               FROM {table}"""


IMPORT_TABLE_DUMPS_SQL = "\nUNION ALL\n".join(
    _column_profile_sql(table, column, column in text_columns.split())
    for table, (text_columns, other_columns) in _DUMPED_COLUMNS.items()
    for column in f"{text_columns} {other_columns}".split()
)
