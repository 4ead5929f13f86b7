"""Pseudonyms, languages and mail threads against plain row-by-row versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date, timedelta

from tripstream.llm import language, pseudonyms, threads

KEY = b"made up for tests"


def personal_value(rng: random.Random) -> tuple[str, str]:
    """An invented value, often one seen before, and what kind it is."""
    kind, number = rng.choice(["card", "date", "address", "ssn"]), rng.randrange(60)
    if kind == "card":
        digits = f"4{number * 7919:014}"
        digits += pseudonyms.luhn_digit(digits)
        return kind, rng.choice(["", " ", "-"]).join(re.findall("....", digits))
    if kind == "date":
        return kind, (date(1960, 1, 30) + timedelta(97 * number)).isoformat()
    if kind == "address":
        return kind, f"10.{number}.{255 - number}.7"
    return kind, f"{100 + number}-{10 + number}-{1000 + number}"


def test_pseudonyms_are_one_to_one_over_all_documents(spark):
    rng = random.Random(8)
    documents = [[personal_value(rng) for _ in range(rng.randint(0, 12))] for _ in range(150)]
    texts = [(i, "Words stay | " + " | ".join(value for _, value in values) + " | as they are.") for i, values in enumerate(documents)]
    found = pseudonyms.with_pseudonyms(spark.createDataFrame(texts, "doc_id int, text string").repartition(5), KEY).collect()
    assert len(found) == 150
    pairs = set()
    for row in found:
        first, *new, last = row["private"]["text"].split(" | ")
        old = documents[row["doc_id"]]
        assert (first, last) == ("Words stay", "as they are.") and row["private"]["n_replaced"] == len(old)
        for (kind, value), name in zip(old, new if old else [], strict=True):
            assert re.sub(r"\d+" if kind == "address" else r"\d", "9", name) == re.sub(r"\d+" if kind == "address" else r"\d", "9", value)
            digits = re.sub(r"[ -]", "", name)
            assert kind != "card" or pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
            assert kind != "date" or date.fromisoformat(name)
            assert kind != "address" or max(map(int, name.split("."))) <= 255
            pairs.add((kind, re.sub(r"[ -]", "", value), digits))
    assert len(pairs) == len({pair[:2] for pair in pairs}) == len({(pair[0], pair[2]) for pair in pairs}) > 150


def plain_languages(pages, model):
    """Language and confidence of pages (host, declared language, text), one after the other."""
    names = model.languages
    letters = [model.likelihoods(text) for _, _, text in pages]
    seen, near, total = Counter(), Counter(), Counter()
    for (host, _, _), own in zip(pages, letters):
        if own and own.index(0.0) < len(names):
            name = names[own.index(0.0)]
            seen[host, name] += 1
            near[host.split(".", 1)[1], name] += 1
            total[name] += 1

    def smoothed(counts, where, above):
        size = sum(counts[where, name] for name in names)
        return {name: (counts[where, name] + language.HOST_PRIOR * above[name]) / (size + language.HOST_PRIOR) for name in names}

    every = {name: (total[name] + 1) / (sum(total.values()) + len(names)) for name in names}
    for (host, declared, _), own in zip(pages, letters):
        if not own:
            yield None, None
            continue
        prior = smoothed(seen, host, smoothed(near, host.split(".", 1)[1], every))
        chances = {name: math.exp(value) * prior[name] * (1 - language.UNKNOWN) for name, value in zip(names, own)}
        chances[None] = math.exp(own[-1]) * language.UNKNOWN
        for given, right in ((declared, language.DECLARED), (host.rsplit(".", 1)[1], language.SUFFIX)):
            if given in names:
                for name in chances:
                    chances[name] *= 1 / len(names) if name is None else right if name == given else (1 - right) / (len(names) - 1)
        best = max(chances, key=chances.get)
        yield best, chances[best] / sum(chances.values())


def test_languages_match_a_plain_calculation(spark):
    rng = random.Random(4)
    words = {"en": "the house and river are old with many trees".split(), "de": "das haus und der fluss sind alt mit vielen".split(),
             "fr": "la maison et le fleuve sont vieux avec beaucoup".split()}
    labelled = [(" ".join(rng.choices(own, k=300)), name) for name, own in words.items()]
    model = language.letter_model(spark.createDataFrame(labelled, "text string, lang string"))
    pages = []
    for _ in range(300):
        host = rng.choice(["a.one.de", "b.one.de", "a.two.com", "b.two.com", "a.three.fr"])
        text = " ".join(rng.choices(words[rng.choice(["en", "de", "fr"])] + ["zq", "xkcd"], k=rng.choice([0, 1, 2, 3, 20])))
        pages.append((host, rng.choice([None, "en", "de", "xx"]), text))
    rows = [(i, f"http://{host}/{i}", f"<html{f' lang={given}' if given else ''}><p>{text}</p>") for i, (host, given, text) in enumerate(pages)]
    found = language.page_languages(spark.createDataFrame(rows, "page_id int, url string, html string"), model).collect()
    assert len(found) == 300
    want = list(plain_languages(pages, model))
    for row in found:
        name, chance = want[row["row"]["page_id"]]
        assert row["language"] == name and (row["confidence"] is None if chance is None else math.isclose(row["confidence"], chance, rel_tol=1e-6))
    assert len({name for name, _ in want}) == 4


def plain_parents(mail):
    """The earlier message that each one answers, found by comparing it with all before it."""
    def plain(text):
        return " ".join(text.lower().split())

    def part(found, at):
        return found[at] if at < len(found) else ""

    split = {number: threads.levels(text) for number, text in mail}
    for number, own in split.items():
        quote, matches = part(own, 1), []
        for other in range(1, number):
            theirs = split[other]
            paragraphs = [{plain(p) for p in re.split(r"\n\s*\n", text)} - {""} for text in (quote, theirs[0])]
            if plain(quote) and plain(quote) == plain(theirs[0]):
                matches.append((0 if plain(part(own, 2)) == plain(part(theirs, 1)) else 1, -other))
            elif paragraphs[0] & paragraphs[1]:
                matches.append((2, -other))
        yield number, -min(matches)[1] if matches else None


def test_threads_match_a_search_of_all_earlier_messages(spark):
    rng, mail = random.Random(6), []
    for number in range(1, 260):
        own = "\n\n".join(rng.choices(["Any news?", "None yet.", "Bring the map.", "At noon, then.", "Thanks!"], k=rng.randint(1, 2)))
        if mail and rng.random() < 0.7:
            quoted = rng.choice(mail[-40:])[1].splitlines()
            if rng.random() < 0.3:
                quoted = quoted[:1]  # only the first line is quoted
            own += "\n" + "\n".join(f"> {line}" for line in quoted)
        mail.append((number, own))
    found = threads.linked(spark.createDataFrame(mail, "message_id long, text string").repartition(4)).collect()
    want = dict(plain_parents(mail))
    assert {row["message_id"]: row["parent_id"] for row in found} == want and sum(p is not None for p in want.values()) > 100
