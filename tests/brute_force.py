"""Brute-force reference implementations of the distributed algorithms."""

from collections import Counter
from collections.abc import Iterable


def find_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(nodes) for node, nodes in components.items()}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def strength_errors(win_counts: Counter, strengths: dict[int, float]) -> list[float]:
    """Return the relative error of each contestant's Bradley-Terry predicted win count."""
    errors = []
    for contestant, strength in strengths.items():
        wins = 1 + sum(win_counts[contestant, opponent] for opponent in strengths)
        predicted = 2 * strength / (strength + 1) + sum(
            (win_counts[contestant, opponent] + win_counts[opponent, contestant])
            * strength
            / (strength + strengths[opponent])
            for opponent in strengths
        )
        errors.append(abs(predicted / wins - 1))
    return errors


def area_under_roc(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    counts = Counter(labeled_scores)
    area = positives = negatives = 0
    for score in sorted({score for _, score in counts}):
        area += counts[True, score] * (negatives + counts[False, score] / 2)
        positives += counts[True, score]
        negatives += counts[False, score]
    return area / (positives * negatives)


def is_known_account(row: dict) -> bool:
    return row["account_id"] not in (None, 4294967295)


def on_radiant(row: dict) -> bool | None:
    return None if row["player_slot"] in (None, 10) else row["player_slot"] < 10


def build_of(row: dict) -> str:
    ids = {row[f"item_{slot}"] or 0 for slot in range(6)}
    return ",".join(str(id_) for id_ in sorted(ids) if id_ > 0)


def group_by_match(rows: Iterable[dict]) -> dict[int, list[dict]]:
    matches: dict[int, list[dict]] = {}
    for row in rows:
        if row["match_id"] is not None:
            matches.setdefault(row["match_id"], []).append(row)
    return matches


def get_match_result(match_rows: list[dict]) -> bool | None:
    """Return whether Radiant won, or None if the result is missing or inconsistent across rows."""
    results = {row["radiant_win"] for row in match_rows} - {None}
    return results.pop() if len(results) == 1 else None


def get_team_accounts(match_rows: list[dict], radiant: bool) -> set[int]:
    return {
        row["account_id"]
        for row in match_rows
        if is_known_account(row) and on_radiant(row) == radiant
    }


def get_team_heroes(match_rows: list[dict], radiant: bool) -> set[int]:
    heroes = {row["hero_id"] or 0 for row in match_rows if on_radiant(row) == radiant}
    return {hero for hero in heroes if hero > 0}


def held_out(match_ids: Iterable[int]) -> set[int]:
    """Return the highest 20% of match IDs as the holdout set."""
    sorted_ids = sorted(match_ids)
    return set(sorted_ids[len(sorted_ids) * 4 // 5 :])
