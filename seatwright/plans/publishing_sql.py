"""DuckDB SQL equivalent of the ``publishing`` plan."""

from seatwright.plans import districts_sql, maps_sql, parliament_sql

REPORTS_SQL = {
    "seat_composition": parliament_sql.SEAT_COMPOSITION_SQL,
    "national_vote_shares": parliament_sql.NATIONAL_VOTE_SHARES_SQL,
    "member_directory": parliament_sql.MEMBER_DIRECTORY_SQL,
    "overhang_report": parliament_sql.OVERHANG_REPORT_SQL,
    "district_report": districts_sql.DISTRICT_REPORT_SQL,
    "district_overview": districts_sql.DISTRICT_OVERVIEW_SQL,
    "closest_races": districts_sql.CLOSEST_RACES_SQL,
    "map_first_vote_leader": maps_sql.MAP_FIRST_VOTE_LEADER_SQL,
    "map_first_vote_share": maps_sql.MAP_FIRST_VOTE_SHARE_SQL,
    "map_second_vote_leader": maps_sql.MAP_SECOND_VOTE_LEADER_SQL,
    "map_second_vote_share": maps_sql.MAP_SECOND_VOTE_SHARE_SQL,
    "winner_popularity": maps_sql.WINNER_POPULARITY_SQL,
}

PUBLISH_ELECTION_REPORTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report_name, election_id, count(*) AS row_count
        FROM ({sql}) GROUP BY election_id""" for name, sql in REPORTS_SQL.items()
)
