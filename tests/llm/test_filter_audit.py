"""The filter audit against applying the filters one after the other in every order."""

import math
import re
from collections import defaultdict
from itertools import permutations

from pestgrid.llm import filter_audit


def brute(documents, labels):
    """Rows of the report from (doc_id, text, lang) and (doc_id, quality, toxic) rows, order by order."""
    good, toxic = ({x[0] for x in labels if x[k] == 1 and x[0] is not None} for k in (1, 2))
    smallest = {}
    for d, text, _ in documents:
        smallest[text or ""] = min(smallest.get(text or "", math.inf), math.inf if d is None else d)
    parts = defaultdict(list)
    for d, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": smallest[text] < (math.inf if d is None else d)}
        parts[lang or ""].append((d, fails))
    rows = []
    for part, docs in parts.items():
        own, shapley = [], defaultdict(int)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed = [d for d, fails in left if fails[f]]
                earlier = sum(fails[f] for _, fails in docs) - len(removed)
                left = [x for x in left if not x[1][f]]
                only = sum(fails[f] and sum(fails.values()) == 1 for _, fails in docs)
                shapley[f] += len(removed)
                own.append((f, (part, "".join(order), step, len(left), len(removed), earlier, only,
                                len(good.intersection(removed)), len(toxic.intersection(removed)))))
        rows += [(*row, shapley[f]) for f, row in own]
    return sorted(rows)


def report(spark, documents, labels, tmp_path):
    spark.createDataFrame(documents, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return sorted(map(tuple, filter_audit.filter_interactions(spark, str(tmp_path)).collect()))


def test_odd_texts_match_every_order(spark, tmp_path):
    varied = " ".join(f"w{i}é" for i in range(120))
    texts = [None, "", " \n\t", varied, varied + " #", varied.upper(), "same " * 150, "SAME " * 150, "one & two", "A", varied + "\v" + varied,
             " ".join(f"w{i % 80}" for i in range(100)), " ".join(f"w{i % 79}" for i in range(100)), "𝄞" * 9 + "A", "é" * 200_000]
    documents = [(1000 - i * 7, t, ("en", None, "", "de")[i % 4]) for i, t in enumerate(texts * 3)]
    documents += [(5, "A", "en"), (5, "A", "de"), (None, varied, "en"), (None, "alone", None)]
    labels = [(d, i % 3 % 2, i % 2) for i, (d, _, _) in enumerate(documents[:30])] + [(77_777, 1, 1), (None, 1, 1)]
    assert report(spark, documents, labels, tmp_path) == brute(documents, labels)


def test_empty_table_has_no_parts(spark, tmp_path):
    assert report(spark, [], [], tmp_path) == []


def test_report_over_documents(spark, sf0001):
    rows = lambda t, *c: list(map(tuple, spark.read.parquet(f"{sf0001}/{t}.parquet").select(*c).collect()))
    got = sorted(map(tuple, filter_audit.filter_interactions(spark, sf0001).collect()))
    assert got == brute(rows("documents", "doc_id", "text", "lang"), rows("labels", "doc_id", "quality", "toxic"))


def test_paths_through_the_lattice():
    edges = filter_audit.lattice(5)
    assert len(edges) == 80 and sum(orders for state, _, orders in edges if state == 0) == math.factorial(5)
    assert all(orders == math.factorial(state.bit_count()) * math.factorial(4 - state.bit_count()) for state, _, orders in edges)
