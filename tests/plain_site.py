"""Sequential pure-Python reference implementation of the site's write logic, used to validate the Spark jobs."""

import math
from collections import defaultdict


def reference_user_id(name: str) -> int:
    """Return the user ID for a new account, equivalent to Java's ``String.hashCode`` of the name."""
    encoded, hash_code = name.encode("utf-16-be"), 0
    for start in range(0, len(encoded), 2):
        hash_code = (
            31 * hash_code + int.from_bytes(encoded[start : start + 2])
        ) % 2**32
    return hash_code - 2**32 if hash_code >= 2**31 else hash_code


def reference_accounts(
    users: list[tuple], requests: list[tuple]
) -> tuple[list[tuple], dict[int, str]]:
    """Return the updated accounts and the status of each registration or genre preference request by ``seq``."""
    accounts = {user[0]: user for user in users}
    statuses = {}
    for seq, action, name, _, _, _, genres, ts in sorted(requests):
        if action == "remove_user":
            accounts.pop(name, None)
        elif action in ("register", "pref") and name is None:
            statuses[seq] = "no_name"
        elif action == "register":
            has_id_collision = any(
                account[1] == reference_user_id(name) for account in accounts.values()
            )
            statuses[seq] = (
                "name_taken"
                if name in accounts
                else "id_collision" if has_id_collision else "accepted"
            )
            if statuses[seq] == "accepted":
                accounts[name] = (name, reference_user_id(name), True, [], ts)
        elif action == "pref":
            statuses[seq] = (
                "no_genres"
                if genres is None
                else "accepted" if name in accounts else "unknown_user"
            )
            if statuses[seq] == "accepted":
                _, uid, _, existing_genres, created_ts = accounts[name]
                accounts[name] = (
                    name,
                    uid,
                    False,
                    [*(existing_genres or []), *filter(None, genres.split(","))],
                    created_ts,
                )
    return list(accounts.values()), statuses


def reference_tags(tags: list[tuple], requests: list[tuple]) -> list[tuple]:
    """Return the tag rows after applying the insert and delete requests in ``seq`` order."""
    rows = [(*tag, None) for tag in tags]
    for seq, action, _, uid, mid, tag, _, ts in sorted(requests):
        if action == "newtag" and None not in (uid, mid, tag):
            rows.append((uid, mid, tag, ts, seq))
        elif action == "remove_tag" and None not in (uid, mid, tag):
            rows = [row for row in rows if row[:3] != (uid, mid, tag)]
    return rows


def reference_ratings(
    ratings: list[tuple], events: list[tuple], requests: list[tuple]
) -> list[tuple]:
    """Return the ratings after applying upserts and deletes in timestamp order, with deletes last on ties."""
    ratings_by_key = defaultdict(list)
    for uid, mid, score, ts in ratings:
        ratings_by_key[uid, mid].append((score, ts))
    changes = [(ts, False, seq, uid, mid, score) for seq, uid, mid, score, ts in events]
    changes += [
        (row[7], True, row[0], row[3], row[4], None)
        for row in requests
        if row[1] == "remove_rating"
    ]
    for ts, is_delete, _, uid, mid, score in sorted(changes):
        upserted_rows = [
            (score, first_ts) for _, first_ts in ratings_by_key[uid, mid]
        ] or [(score, ts)]
        ratings_by_key[uid, mid] = [] if is_delete else upserted_rows
    return [(*key, *row) for key, rows in ratings_by_key.items() for row in rows]


def reference_live_lists(
    ratings: list[tuple], events: list[tuple], similar_lists: dict[int, list]
) -> list[tuple]:
    """Return each user's real-time recommendations after the events, as ``(uid, mid, score, rank)`` rows.

    ``similar_lists`` maps each movie ID to its ``(mid, sim)`` neighbours.
    """
    similarities = defaultdict(
        dict, {mid: dict(entries or []) for mid, entries in similar_lists.items()}
    )
    rows = []
    for uid in {event[1] for event in events}:
        user_events = sorted(
            (
                (ts, seq, mid, score)
                for seq, rater_uid, mid, score, ts in events
                if rater_uid == uid
            ),
            reverse=True,
        )
        rated_mids = {mid for _, _, mid, _ in user_events} | {
            mid for rater_uid, mid, _, _ in ratings if rater_uid == uid
        }
        scored_candidates = []
        for _, mid in sorted(
            (-sim, mid)
            for mid, sim in similarities[user_events[0][2]].items()
            if mid not in rated_mids
        )[:20]:
            neighbour_ratings = [
                (similarities[mid][rated_mid], score)
                for _, _, rated_mid, score in user_events[:20]
                if similarities[mid].get(rated_mid, 0) > 0.6
            ]
            if neighbour_ratings:
                n_liked = sum(score > 3 for _, score in neighbour_ratings)
                base_score = sum(sim * score for sim, score in neighbour_ratings) / len(
                    neighbour_ratings
                )
                scored_candidates.append(
                    (
                        base_score
                        + math.log10(max(n_liked, 1))
                        - math.log10(max(len(neighbour_ratings) - n_liked, 1)),
                        mid,
                    )
                )
        ranking = sorted(
            scored_candidates, key=lambda entry: (-round(entry[0], 6), entry[1])
        )
        rows += [
            (uid, mid, score, rank) for rank, (score, mid) in enumerate(ranking, 1)
        ]
    return sorted(rows)
