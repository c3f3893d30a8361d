import itertools
import random

from mergelens.operators import co_changes, review_network


def plain_sets(files, least):
    """Closed sets by intersecting every choice of ``least`` pull requests: {repository: {pr: files}}."""
    found = set()
    for repo, prs in files.items():
        for chosen in itertools.combinations(prs.values(), least):
            both = frozenset.intersection(*chosen)
            if len(both) > 1:
                having = sum(both <= own for own in prs.values())
                most = max(sum(m in own for own in prs.values()) for m in both)
                found.add((repo, "\n".join(sorted(both)), len(both), having, having / most))
    return found


def test_sets_equal_those_of_all_choices_of_prs(spark):
    rng = random.Random(4)
    names = ["README", "a/x.py", "a/y.py", "a/b/é.py", "a/b/z.py", "c/x.py", "c//y", "/top", "Z/1", "z/1"]
    files = {repo: {100 * repo + i: frozenset(rng.sample(names, rng.choice([1, 3, 5, 8]))) for i in range(13)} for repo in (1, 2)}
    prs = spark.createDataFrame([(i, repo) for repo, own in files.items() for i in own], "id long, repo_id long")
    rows = [(i, f) for own in files.values() for i, changed in own.items() for f in changed]
    details = spark.createDataFrame([*rows, *rows[:20], (100, None), (7, "a/x.py")], "pr_id long, filename string")
    got = co_changes.files_changed_together(prs, details, least=4).collect()
    want = plain_sets(files, 4)
    assert len(want) > 20
    assert len(got) == len({(r.repo_id, r.kind, r.members) for r in got})
    assert {(r.repo_id, *r[2:]) for r in got if r.kind == "file"} == want
    folders = {repo: {i: frozenset(f.rpartition("/")[0] for f in own) for i, own in known.items()} for repo, known in files.items()}
    assert {(r.repo_id, *r[2:]) for r in got if r.kind == "folder"} == plain_sets(folders, 4)


def test_influence_stays_as_it_is_after_another_round(spark):
    rng = random.Random(6)
    people = [f"p{i}" for i in range(12)]
    prs = [(i, rng.choice(people[:9])) for i in range(60)]
    reviews = [(i, rng.choice(people), rng.choice(["APPROVED", "COMMENTED"])) for i, _ in prs for _ in range(2)]
    odd = [(0, None, "APPROVED"), (1, "nobody", "PENDING"), (999, "stranger", "APPROVED")]
    rows = review_network.reviewer_influence(
        spark.createDataFrame(prs, "id long, user string"),
        spark.createDataFrame(reviews + reviews[:30] + odd, "pr_id long, user string, state string")).collect()
    links = {}
    for i, author in prs:
        for reviewer in {r for j, r, _ in reviews if j == i} - {author}:
            links.setdefault(author, []).append(reviewer)
    known = {r.login: r.influence for r in rows}
    assert set(known) == set(links) | {r for own in links.values() for r in own}
    spread = (0.15 + 0.85 * sum(x for p, x in known.items() if p not in links)) / len(known)
    for r in rows:
        passed = sum(0.85 * known[a] * own.count(r.login) / len(own) for a, own in links.items())
        assert abs(spread + passed - r.influence) < 0.005 * r.influence
        assert r.authors == sum(r.login in own for own in links.values())
        assert r.reviewed_prs == sum(own.count(r.login) for own in links.values())
    assert abs(sum(known.values()) - 1) < 1e-9
    assert review_network.reviewer_influence(spark.createDataFrame([], "id long, user string"), spark.createDataFrame(
        [], "pr_id long, user string, state string")).collect() == []
