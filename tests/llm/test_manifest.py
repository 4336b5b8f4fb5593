"""The hash tree against a plain one that hashes every level anew for each row."""

import hashlib

from pyspark.sql import functions as F

from registro.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def rise(nodes, at=None):
    """The top over ``nodes`` and the siblings of node ``at`` on the way."""
    proof = ""
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        if at is not None:
            at, slot = divmod(at, 16)
            proof += "".join(x for i, x in enumerate(runs[at]) if i != slot)
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proof


def plain(rows, claims, every):
    """Results of each ``every``-th row (doc_id, source, lang, text) of a group. Ids are unique."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for group in groups.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    leaves = {name: [leaf_of(r) for r in groups[name]] for name in names}
    tops = [rise(leaves[name])[0] for name in names]
    root, out = rise(tops)[0], {}
    for g, name in enumerate(names):
        for i, row in list(enumerate(groups[name]))[::every]:
            proof = rise(leaves[name], i)[1] + rise(tops, g)[1]
            changed = [*leaves[name]]
            changed[i] = leaf_of((*row[:3], claims(row[3])))
            folded = rise([*tops[:g], rise(changed)[0], *tops[g + 1:]])[0]
            out[row[0]] = (leaves[name][i], tops[g], root, sha(proof), folded, folded == root)
    return out


def test_equals_plain_tree(spark):
    """One group is larger than a block, so that its tree has two layers. The texts are made up."""
    texts = [None, "", "-", " ", "ABC é 日本 😀", "plain text", "X" * 7000]
    rows = [(i * 3, f"s{i % 19}" if i % 9 == 0 else ("big" if i % 9 > 1 else None), [None, "en", ""][i % 4 % 3], texts[i % 7]) for i in range(5600)]
    rows.append((None, "only", None, None))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").withColumns({"node": F.lit(1), "group": F.lit("x"), "size": F.lit(0)})
    lowered = manifest.leaf_hash(COLUMNS, {"text": F.lower("text")})
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified)
             for r in manifest.build_manifest(docs.repartition(5), COLUMNS, lowered).collect()}
    assert len(found) == len(rows)
    checked = plain(rows, lambda t: t and t.lower(), every=61)
    assert {i: found[i] for i in checked} == checked
    assert not all(r[-1] for r in found.values())


def test_own_leaves_verify_with_odd_ids(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, None, None), (None, None, None)], "doc_id long, source string, text string")
    found = manifest.build_manifest(docs, ["doc_id", "text"]).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert manifest.build_manifest(docs.limit(0), ["doc_id", "text"]).count() == 0
