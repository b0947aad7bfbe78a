"""Brute-force checks for jobs with no exact expected output. Each takes a job's result rows and input directory.

Each check asserts invariants that must hold for any input. Some also return a data-dependent quality metric.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagcue.sql_parts import ARCHIVED_CTE, LOGGED_CTE, MODEL_CTES, scores, utc_day
from tests.support import query

SPLIT_TIMESTAMP = "TIMESTAMPTZ '2024-03-25 00:00:00+00'"


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


def group_rankings(rows):
    """Validate the rankings in `key, item, score, rank` rows and return each key's items in rank order."""
    ordered = {
        key: sorted(group, key=lambda row: (-row[1], row[0]))
        for key, group in group_by_key(rows).items()
    }
    for group in ordered.values():
        assert [rank for _, _, rank in group] == list(range(1, len(group) + 1))
        assert len({item for item, _, _ in group}) == len(group)
        assert all(math.isfinite(score) for _, score, _ in group)
    return {key: [item for item, _, _ in group] for key, group in ordered.items()}


def most_common(counts, limit):
    return sorted(counts, key=lambda item: (-counts[item], item))[:limit]


def query_post_tags(data_dir):
    statement = f"WITH {LOGGED_CTE} SELECT row_id, token FROM logged WHERE kind = 'tag' AND token <> 'None'"
    return group_by_key(query(data_dir, statement))


def query_author_tags(data_dir, condition="true"):
    statement = "SELECT DISTINCT author_id, token FROM archived WHERE kind = 'tag' AND author_id IS NOT NULL"
    return group_by_key(
        query(data_dir, f"WITH {ARCHIVED_CTE} {statement} AND {condition}")
    )


def query_post_counts(data_dir):
    return dict(
        query(
            data_dir,
            f"WITH {LOGGED_CTE} SELECT kind || ' ' || token, count(*) FROM logged GROUP BY ALL",
        )
    )


def token_dictionaries(rows, data_dir):
    assert {
        f"{kind} {token}": posts for kind, token, _, posts, _ in rows
    } == query_post_counts(data_dir)
    for entries in group_by_key(rows).values():
        assert sorted(ordinal for _, ordinal, _, _ in entries) == list(
            range(len({entry[0] for entry in entries}))
        )
        assert {size for *_, size in entries} == {len(entries)}


def extend_dictionary(rows, data_dir):
    old_ordinals = dict(
        query(data_dir, "SELECT kind || ' ' || token, ordinal FROM model_dictionary")
    )
    counts = query_post_counts(data_dir)
    expected = {
        entry: (old_ordinals.get(entry), counts.get(entry, 0))
        for entry in old_ordinals | counts
    }
    assert {
        f"{kind} {token}": (old_ordinal, posts)
        for kind, token, _, old_ordinal, posts in rows
    } == expected
    assert all(
        ordinal == old_ordinal
        for _, _, ordinal, old_ordinal, _ in rows
        if old_ordinal is not None
    )
    next_ordinal = max(old_ordinals.values(), default=-1) + 1
    new_ordinals = sorted(
        ordinal for _, _, ordinal, old_ordinal, _ in rows if old_ordinal is None
    )
    assert new_ordinals == list(
        range(next_ordinal, next_ordinal + len(expected) - len(old_ordinals))
    )


def approx_heavy_tokens(rows, data_dir):
    reported = {(kind, token): rest for kind, token, *rest in rows}
    assert len(reported) == len(rows)
    statement = """SELECT kind, token, count(*), sum(count(*)) OVER (PARTITION BY kind)
                   FROM interactions WHERE token IS NOT NULL GROUP BY kind, token"""
    for kind, token, count, total in query(data_dir, statement):
        if (kind, token) in reported:
            estimate, kind_rows = reported.pop((kind, token))
            assert (
                kind_rows == total
                and count >= 0.001 * total
                and abs(estimate - count) <= 0.001 * total
            )
        else:
            assert count < 0.002 * total
    assert not reported


def approx_interaction_quantiles(rows, data_dir):
    statement = f"""WITH {LOGGED_CTE} SELECT kind || ' post', count(*) FROM logged GROUP BY kind, row_id
                    UNION ALL SELECT kind || ' token', count(*) FROM logged GROUP BY kind, token"""
    sizes = group_by_key(query(data_dir, statement))
    assert len(rows) == 4 * len(sizes)
    for kind, side, permille, estimate, population in rows:
        values = sorted(sizes[f"{kind} {side}"])
        assert (estimate, population) == (
            values[-(-permille * len(values) // 1000) - 1],
            len(values),
        )


def approx_dictionary_growth(rows, data_dir):
    statement = f"SELECT DISTINCT kind, {utc_day('collected_at')}, token FROM interactions WHERE token IS NOT NULL"
    seen = group_by_key(query(data_dir, statement))
    assert sorted(row[:2] for row in rows) == sorted(
        {(kind, day) for kind in seen for day, _ in seen[kind]}
    )
    for kind, day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, math.inf)):
            exact = len(
                {
                    token
                    for seen_on, token in seen[kind]
                    if 0 <= (day - seen_on).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def approx_cross_counts(rows, data_dir):
    reported = {(tag, word): rest for tag, word, *rest in rows}
    statement = f"""
        WITH {LOGGED_CTE}, tags AS (SELECT *, count(*) OVER (PARTITION BY token) AS n FROM logged WHERE kind = 'tag')
        SELECT t.token, w.token, n, count(*), (SELECT count(DISTINCT row_id) FROM tags)
        FROM tags t JOIN logged w USING (row_id) WHERE w.kind = 'word' GROUP BY t.token, w.token, n"""
    for tag, word, posts, count, total in query(data_dir, statement):
        if (tag, word) in reported:
            estimate, tag_posts = reported.pop((tag, word))
            assert (
                tag_posts == posts
                and count >= 0.001 * total
                and abs(estimate - count) <= 0.2 * count
            )
        else:
            assert count < 0.002 * total
    assert not reported


def approx_tag_audience_neighbours(rows, data_dir):
    authors = group_by_key(
        (tag, author)
        for author, tags in query_author_tags(data_dir).items()
        for tag in tags
    )
    audiences = {
        tag: set(members) for tag, members in authors.items() if len(members) >= 5
    }

    def jaccard(tag, other):
        return len(audiences[tag] & audiences[other]) / len(
            audiences[tag] | audiences[other]
        )

    for tag, other, estimate, _ in rows:
        assert tag != other and 0 < estimate == pytest.approx(jaccard(tag, other))
    neighbours = group_rankings(rows)
    for tag in audiences:
        top_similarities = sorted(
            jaccard(tag, other) for other in audiences if other != tag
        )[-5:]
        assert len(neighbours.get(tag, [])) <= 5
        assert (
            sum(jaccard(tag, other) for other in neighbours.get(tag, []))
            >= 0.9 * sum(top_similarities) - 1e-9
        )


def approx_recommend_tags(rows, data_dir):
    statement = f"""WITH {LOGGED_CTE}, {MODEL_CTES}
                    SELECT *, rank() OVER (PARTITION BY row_id ORDER BY score DESC) FROM {scores("logged")}"""
    exact = {
        (post, tag): (score, rank)
        for post, tag, score, rank in query(data_dir, statement)
    }
    assert all(len(tags) <= 4 for tags in group_rankings(rows).values())
    assert all(math.isclose(score, exact[post, tag][0]) for post, tag, score, _ in rows)
    exact_row_count = sum(
        min(4, count) for count in Counter(post for post, _ in exact).values()
    )
    assert (
        sum(exact[post, tag][1] <= 4 for post, tag, _, _ in rows)
        >= 0.9 * exact_row_count
    )


def learn_kind_weights(rows, data_dir):
    statement = f"""
        WITH {LOGGED_CTE}, {MODEL_CTES},
        truth AS (
            SELECT row_id, list(token) AS tags FROM logged WHERE kind = 'tag' GROUP BY ALL HAVING tags <> ['None']
        )
        SELECT sum(if(kind = 'tag', weight, 0)) / 100, sum(if(kind = 'word', weight, 0)) / 100,
               sum(if(kind = 'mention', weight, 0)) / 100, 1, bool_or(list_contains(tags, item))
        FROM logged JOIN truth USING (row_id) JOIN model USING (kind, token)
        WHERE item <> 'None' AND NOT (kind = 'word' AND list_contains(tags, token)) GROUP BY row_id, item"""
    examples = np.array(query(data_dir, statement), dtype=float).reshape(-1, 5)
    features, labels = examples[:, :4], examples[:, 4]
    if len(set(labels)) < 2:
        assert not rows
        return
    assert [count for *_, count in rows] == [len(labels)] * 4
    fitted = {term: coefficient for term, coefficient, _ in rows}
    coefficients = np.array(
        [fitted[term] for term in ("tag", "word", "mention", "intercept")]
    )
    probabilities = 1 / (1 + np.exp(-features @ coefficients))
    penalty = np.diag([2e-5, 2e-5, 2e-5, 0])
    gradient = (
        features.T @ (probabilities - labels) / len(labels) + penalty @ coefficients
    )
    hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
        labels
    ) + penalty
    max_newton_step = np.abs(np.linalg.solve(hessian, gradient)).max()
    assert max_newton_step < 1e-6
    return max_newton_step


def learn_tag_classifier(rows, data_dir):
    """Return the hit count relative to a baseline that always predicts the four most common tags."""
    statement = f"SELECT post_id, min(collected_at) < {SPLIT_TIMESTAMP} FROM interactions WHERE token IS NOT NULL GROUP BY ALL"
    is_train = dict(query(data_dir, statement))
    tags = query_post_tags(data_dir)
    predicted = group_rankings(rows)
    labels = Counter(tag for post in tags if is_train[post] for tag in tags[post])
    assert set(predicted) == {
        post for post, in_train in is_train.items() if labels and not in_train
    }
    assert all(
        len(top_k) == min(4, len(labels)) and set(top_k) <= labels.keys()
        for top_k in predicted.values()
    )
    popular = set(most_common(labels, 4))
    hits = sum(
        not set(top_k).isdisjoint(tags[post]) for post, top_k in predicted.items()
    )
    return hits / max(1, sum(not popular.isdisjoint(tags[post]) for post in predicted))


def learn_author_tag_factors(rows, data_dir):
    """Return the hit count relative to a baseline recommending the ten most common tags an author has not used."""
    train, test = (
        query_author_tags(data_dir, f"posted_at {comparison} {SPLIT_TIMESTAMP}")
        for comparison in ("<", ">=")
    )
    tag_counts = Counter(tag for tags in train.values() for tag in tags)
    recommended = group_rankings(rows)
    popular = most_common(tag_counts, len(tag_counts))
    hits = 0
    baseline_hits = 0
    assert recommended.keys() <= train.keys()
    for author, tags in train.items():
        used, top_k = set(tags), set(recommended.get(author, []))
        unused = [tag for tag in popular if tag not in used]
        assert len(top_k) == min(10, len(unused)) and top_k <= set(unused)
        hits += len(top_k.intersection(test[author]))
        baseline_hits += len(set(unused[:10]).intersection(test[author]))
    return hits / max(1, baseline_hits)


def learn_tag_vectors(rows, data_dir):
    statement = f"""WITH {LOGGED_CTE} SELECT t.token, dense_rank() OVER (ORDER BY w.token) - 1, ln(1 + count(*))
                    FROM logged t JOIN logged w USING (row_id)
                    WHERE t.kind = 'tag' AND t.token <> 'None' AND w.kind = 'word' GROUP BY t.token, w.token"""
    cells = query(data_dir, statement)
    if not cells:
        assert not rows
        return
    tag_index = {tag: index for index, tag in enumerate({tag for tag, _, _ in cells})}
    matrix = np.zeros((len(tag_index), 1 + max(word for _, word, _ in cells)))
    for tag, word, value in cells:
        matrix[tag_index[tag], word] = value
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    eigenvalues = np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:16]
    basis = np.zeros((len(tag_index), np.sum(eigenvalues > 1e-9)))
    assert len(rows) == basis.size
    for tag, dimension, value in rows:
        basis[tag_index[tag], dimension] = value
    assert np.abs(basis.T @ basis - np.eye(basis.shape[1])).max() < 0.001
    energy_ratio = np.sum((basis.T @ matrix) ** 2) / eigenvalues.sum()
    assert energy_ratio >= 0.9
    return energy_ratio


def learn_post_topics(rows, data_dir):
    """Return the lift in topic agreement for post pairs that share a frequent tag, relative to all post pairs."""
    statement = f"""WITH {LOGGED_CTE} SELECT w.row_id, count(*) FROM logged w
                    ANTI JOIN logged t ON t.kind = 'tag' AND t.row_id = w.row_id AND t.token = w.token
                    WHERE w.kind = 'word' GROUP BY ALL"""
    assert sorted((post, word_count) for post, _, word_count in rows) == sorted(
        query(data_dir, statement)
    )
    topics = {post: topic for post, topic, _ in rows}
    assert set(topics.values()) <= set(range(20))

    def pairwise_agreement(labels):
        return sum(
            math.comb(count, 2) for count in Counter(labels).values()
        ) / math.comb(len(labels), 2)

    tags = query_post_tags(data_dir)
    topics_by_tag = group_by_key(
        (tag, topic) for post, topic in topics.items() for tag in tags[post]
    )
    tag_agreements = [
        pairwise_agreement(labels)
        for labels in topics_by_tag.values()
        if len(labels) >= 20
    ]
    return (
        np.mean(tag_agreements) / pairwise_agreement(topics.values())
        if tag_agreements
        else None
    )


def learn_author_segments(rows, data_dir):
    """Return the within-cluster sum of squares relative to a single-segment baseline."""
    tags = query_author_tags(data_dir)
    assert sorted((row[0], row[3]) for row in rows) == sorted(
        (author, len(used)) for author, used in tags.items()
    )
    if not rows:
        return None
    tag_index = {
        tag: index
        for index, tag in enumerate({tag for used in tags.values() for tag in used})
    }
    vectors = np.zeros((len(rows), len(tag_index)))
    for vector, (author, *_) in zip(vectors, rows):
        vector[[tag_index[tag] for tag in tags[author]]] = len(tags[author]) ** -0.5
    segments = np.array([row[1] for row in rows])
    distances = np.array([row[2] for row in rows])
    assert set(segments) <= set(range(20))
    centroid_dists = {
        s: np.sum((vectors - vectors[segments == s].mean(axis=0)) ** 2, axis=1)
        for s in set(segments)
    }
    assert np.allclose(
        distances,
        [centroid_dists[segment][index] for index, segment in enumerate(segments)],
        atol=1e-9,
    )
    assert (
        np.mean(distances - np.min(list(centroid_dists.values()), axis=0) <= 0.001)
        >= 0.95
    )
    return distances.sum() / max(np.sum((vectors - vectors.mean(axis=0)) ** 2), 1e-9)
