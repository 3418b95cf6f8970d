"""Column-name rules: snake_case and the shared key names.

These run on schema metadata only (a list of names on the driver), never on rows.
"""

from __future__ import annotations

def snake_case(name: str) -> str:
    """The words of a column name in lower case, joined by '_'.

    Words are made of letters and digits; anything else separates them. A capital A-Z after
    a small letter a-z or a digit begins a new word.
    'Team ID' -> team_id, 'playerID' -> player_id, 'FG3M' -> fg3_m, 'FG%' -> fg, 'Año' -> año.
    """
    words, before = [""], ""
    for char in name:
        begins = "A" <= char <= "Z" and ("a" <= before <= "z" or before.isdigit())
        if begins or not char.isalnum():
            words.append("")
        if char.isalnum():
            words[-1] += char
        before = char
    return "_".join(word.lower() for word in words if word)


def snake_case_mapping(columns: list[str], table: str = "") -> list[tuple[str, str]]:
    """(raw, clean) pairs in column order; raises when two columns collide."""
    pairs = [(c, snake_case(c)) for c in columns]
    seen: dict[str, str] = {}
    for raw, clean in pairs:
        if clean in seen:
            raise ValueError(
                f"table {table!r}: columns {seen[clean]!r} and {raw!r} both become {clean!r}")
        seen[clean] = raw
    return pairs


# Aliases that always mean the shared key, compared in lower case.
KEY_ALIASES = {"person_id": "player_id", "playerid": "player_id",
               "teamid": "team_id", "gameid": "game_id"}


def canonical_key_name(column: str, table: str) -> str:
    """Shared key name for a column; a bare 'id' takes its meaning from the table name."""
    low = column.lower()
    if low in KEY_ALIASES:
        return KEY_ALIASES[low]
    if low == "id":
        t = table.lower()
        if "team" in t:
            return "team_id"
        if "player" in t:
            return "player_id"
    return column


def id_like(name: str) -> bool:
    """Columns typed as integer keys: the name contains 'id' anywhere."""
    return "id" in name.lower()


def date_like(name: str) -> bool:
    """Columns typed as timestamps: 'date', 'dt' or 'fecha' in the name, and not id-like."""
    low = name.lower()
    return not id_like(low) and any(tok in low for tok in ("date", "dt", "fecha"))
