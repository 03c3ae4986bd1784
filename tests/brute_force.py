"""Brute-force Python reference implementations used to verify the Spark jobs."""

import gzip
import json
import re
import zlib
from collections import defaultdict
from datetime import datetime


def classify(text):
    """Return ``(reason, None)`` for a rejected line or ``(None, event)`` for a valid one."""
    if not text.strip():
        return "blank", None
    try:
        document = json.loads(text.strip(), parse_constant=int)
    except ValueError:
        return "not_object", None
    if not isinstance(document, dict):
        return "not_object", None
    for field in ("id", "type"):
        if type(document.get(field)) not in (str, int, float):
            return f"bad_{field}", None
    for field in ("actor", "repo"):
        if not isinstance(document.setdefault(field, {}), dict):
            return f"bad_{field}", None
    timestamp = document.get("created_at")
    if "\0" in str(timestamp):
        # Python would treat the NUL as a string terminator.
        return "bad_time", None
    try:
        timestamp = (
            None
            if timestamp is None
            else datetime.fromisoformat(timestamp).replace(tzinfo=None)
        )
    except (TypeError, ValueError):
        return "bad_time", None

    string_fields = {
        "id": str(document["id"]),
        "event_type": str(document["type"]),
        "actor_login": document["actor"].get("login"),
        "repo_name": document["repo"].get("name"),
    }
    wrapper = [document.get("payload") or {}]
    nuls_removed = 0
    for container, key in _iter_json_slots(wrapper):
        if "\0" in str(key):
            return "nul_character", None
        if isinstance(container[key], str):
            nuls_removed += container[key].count("\0")
            container[key] = container[key].replace("\0", "")
    if any("\0" in value for value in string_fields.values() if value):
        return "nul_character", None
    defaulted = document.get("payload") in (None, False, 0, "", [])
    cleaning_stats = {"defaulted": defaulted, "nuls_removed": nuls_removed}
    return None, {
        **string_fields,
        "created_at": timestamp,
        "payload": wrapper[0],
        **cleaning_stats,
    }


def raw_rows(lines, source_file):
    """Return the expected raw table rows for the valid entries in ``lines``."""
    columns = ("id", "event_type", "actor_login", "repo_name", "created_at", "payload")
    accepted = (event for _, event in map(classify, lines) if event)
    return [
        {name: e[name] for name in columns} | {"source_file": source_file}
        for e in accepted
    ]


def _iter_json_slots(root):
    containers = [root]
    for container in containers:
        for key in container if isinstance(container, dict) else range(len(container)):
            yield container, key
            if isinstance(container[key], (dict, list)):
                containers.append(container[key])


def decompress_lines(content):
    """Return the lines of a gzip file, or ``None`` if it is corrupt."""
    try:
        return re.split(r"\r\n|\r|\n", gzip.decompress(content).decode())
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def facts(records):
    required = ("actor_login", "repo_name", "created_at")
    return [
        record
        for record in records
        if all(record[name] is not None for name in required)
    ]


def contributors(records):
    """Map each repository to its set of contributor logins."""
    users_by_repo = defaultdict(set)
    for fact in facts(records):
        is_contribution = fact["event_type"] in ("PushEvent", "PullRequestEvent")
        if is_contribution and not fact["actor_login"].endswith("[bot]"):
            users_by_repo[fact["repo_name"]].add(fact["actor_login"])
    return users_by_repo


def connected_components(users_by_repo):
    """Find each repository's connected component using breadth-first search.

    Return ``(repo, minimum repo name in the component, repo count, user count)`` tuples.
    """
    rows, unvisited = [], set(users_by_repo)
    while unvisited:
        repos, users, frontier = set(), set(), {min(unvisited)}
        while frontier:
            repos |= frontier
            unvisited -= frontier
            users.update(*(users_by_repo[repo] for repo in frontier))
            frontier = {repo for repo in unvisited if users_by_repo[repo] & users}
        rows += [(repo, min(repos), len(repos), len(users)) for repo in repos]
    return sorted(rows)


def page_rank(records, iterations=20):
    """Return each repository's user count and PageRank score, using synchronous updates."""
    graph = defaultdict(set)
    for fact in facts(records):
        user = ("user", fact["actor_login"])
        repo = ("repo", fact["repo_name"])
        graph[user].add(repo)
        graph[repo].add(user)
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(graph)
            + 0.85 * sum(scores[n] / len(graph[n]) for n in neighbours)
            for node, neighbours in graph.items()
        }
    return {
        name: (len(graph[node_type, name]), score)
        for (node_type, name), score in scores.items()
        if node_type == "repo"
    }


def area_under_roc(labelled_scores):
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
