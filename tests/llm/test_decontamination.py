from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from tallyward.llm import decontamination, jobs, templates
from tallyward.llm.decontamination import find_leaks, flag_leaks
from tallyward.llm.frames import stored
from tests.llm.samples import make_documents_df, collect_sorted, prose
from tests.support.compare import rows_of
from tests.support.tables import make_df

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to school and {b} walks {y} {u} more than {a2}. "
    "How far does {b2} walk on the way there and back?"
)
SHORT_QUESTION = "Which river is the longest here?"
ARITHMETIC_QUESTION = "What is 12 + 7 - 30 + 41 - 5 + 66 - 17 + 8 - 29 + 10 - 3 + 52?"
MONEY_TEMPLATE = "Janet has {} dollars and Bob has {} dollars. Sue has {} dollars. How many dollars in all?"
LAMP_TEMPLATE = (
    "A lamp draws 60 {0} and a fan 40 {0}. How many {0} do both draw together?"
)


def make_question(a="Tom", b="Ann", x="3", y="2", unit="miles", a2=None, b2=None):
    return QUESTION_TEMPLATE.format(a=a, b=b, x=x, y=y, u=unit, a2=a2 or a, b2=b2 or b)


# Each case is (text, expected contaminated flag, expected reparameterised flag).
CASES = [
    (f"{prose(1, 30)} {make_question()} {prose(2, 30)}", True, False),
    (make_question().upper(), True, False),
    (make_question().lower().replace(" ", " \n ").replace(".", ";"), True, False),
    (make_question().title(), True, False),
    (make_question("Émile", "Priya", "1,250.5", "seven", "km"), True, True),
    (make_question("Raj", "Lee") + " " + make_question("Lee", "Kim"), True, True),
    (make_question().replace("than", "compared with"), True, False),
    (make_question("Raj", "Lee", a2="Lee", b2="Raj"), False, False),
    (make_question("Raj", "Lee", a2="Kim", b2="Joe"), False, False),
    (make_question("someone", "nobody", "happily", "some", "lanes"), False, False),
    (" ".join(make_question().split()[:12]), False, False),
    (" ".join(make_question().split()[:13]), True, False),
    (f"{prose(3, 20)} {SHORT_QUESTION}", True, False),
    (ARITHMETIC_QUESTION, True, False),
    ("What is " + " ".join(map(str, range(40))), False, False),
    ("yes or no", False, False),
    (prose(4, 60_000) + " " + make_question(), True, False),
    (prose(5, 500), False, False),
    (make_question("Raj", "Raj"), False, False),
    (MONEY_TEMPLATE.format(11, 2, 11), True, True),
    (MONEY_TEMPLATE.format(11, 2, 30), True, True),
    (MONEY_TEMPLATE.format(11, 2, 30).replace("dollars", "euros", 1), False, False),
    (LAMP_TEMPLATE.format("volts"), True, True),
    ("As of 2019 name the largest ocean.", True, False),
    ("", False, False),
    (None, False, False),
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, make_question()),
        (1, make_question()),
        (2, SHORT_QUESTION),
        (None, ARITHMETIC_QUESTION),
        (4, None),
        (5, ""),
        (6, "yes or no"),
    ]
    rows += [
        (7, MONEY_TEMPLATE.format(5, 7, 5)),
        (8, LAMP_TEMPLATE.format("watts")),
        (9, "name the largest ocean"),
    ]
    return make_df(spark, "item_id bigint, text string", rows)


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_flags_known_cases(spark, items, options):
    docs_df = make_documents_df(
        spark, [text for text, *_ in CASES], contaminated="mine", key="k", item_id=7
    )
    rows = collect_sorted(flag_leaks(docs_df, items, **options))
    assert [(row["contaminated"], row["reparameterised"]) for row in rows] == [
        tuple(case[1:]) for case in CASES
    ]
    match_details = [
        (rows[i]["item_ids"], rows[i]["matched_words"]) for i in (0, 12, 13, -1)
    ]
    assert match_details == [([1], 25), ([2], 6), ([], 14), ([], 0)]
    assert [
        (row["text"], row["short_item_ids"]) for row in rows if row["short_item_ids"]
    ] == [("yes or no", [6])]
    assert {(row["key"], row["item_id"]) for row in rows} == {("k", 7)}


def test_flags_rows_with_duplicate_or_null_ids_independently(spark, items):
    docs_df = make_documents_df(
        spark,
        [make_question(), make_question(), "clean", make_question(), "clean"],
        [1, 1, 1, None, None],
    )
    flags = [
        (row["text"] == "clean", row["contaminated"])
        for row in collect_sorted(flag_leaks(docs_df, items))
    ]
    assert sorted(flags) == [(False, True)] * 3 + [(True, False)] * 2


def test_empty_inputs(spark, items):
    assert flag_leaks(make_documents_df(spark, []), items).count() == 0
    assert (
        not flag_leaks(make_documents_df(spark, [make_question()]), items.limit(0))
        .first()
        .contaminated
    )


def _encode_words(words: list[str], last_symbol: str = "") -> list[str]:
    units = {
        *templates.UNIT_SYMBOLS,
        *templates.UNIT_NAMES,
        *[f"{name}s" for name in templates.UNIT_NAMES],
    }
    symbols = []
    for word in words:
        value = word.lower()
        may_be_slot = word.lower() not in templates.SENTENCE_OPENERS
        if value.isdigit() or value in templates.NUMBER_WORDS:
            last_symbol = "<number>"
        elif value not in units and may_be_slot and re.match("[A-Z][a-z]", word):
            last_symbol = "<name>"
        else:
            follows_quantity = (
                last_symbol in ["<number>", *templates.QUANTIFIERS]
                and value not in templates.CONNECTIVES
            )
            last_symbol = (
                "<unit>"
                if value in units or (follows_quantity and may_be_slot)
                else value
            )
        symbols.append(last_symbol)
    return symbols


def _count_covered_words(doc_text: str, item_text: str) -> int:
    """Count matched item words by comparing sliding windows at every alignment, or return 0 if too few match."""
    doc_words, item_words = (
        re.findall("[A-Za-z]+|[0-9]+", text) for text in (doc_text, item_text)
    )
    doc_symbols = _encode_words(doc_words)
    item_symbols = _encode_words(item_words)
    width = min(8, len(item_words))
    item_variants = [
        _encode_words([*map(case_fn, item_words)], context)
        for case_fn in (str, str.lower, str.title)
        for context in ("", "<number>")
    ]
    doc_words, item_words, covered = (
        [*map(str.lower, doc_words)],
        [*map(str.lower, item_words)],
        set(),
    )
    for offset in range(-len(item_words), len(doc_words)):
        matched, anchors = set(), set()
        for start in range(max(-offset, 0), len(item_words) - width + 1):
            if any(
                doc_symbols[start + offset : start + offset + width]
                == variant[start : start + width]
                for variant in item_variants
            ):
                positions = set(range(start, start + width))
                exact_positions = {
                    pos
                    for pos in positions
                    if item_words[pos] == doc_words[pos + offset]
                }
                literal_positions = {
                    pos for pos in positions if not item_symbols[pos].startswith("<")
                }
                if literal_positions <= exact_positions:
                    matched |= positions
                    anchors |= {
                        pos
                        for pos in exact_positions
                        if literal_positions and item_symbols[pos] != "<number>"
                    }
                    covered |= positions if exact_positions == positions else set()
        slots = {
            (item_symbols[pos], item_words[pos], doc_words[pos + offset])
            for pos in matched
            if item_symbols[pos].startswith("<")
        }
        slots = {
            (
                slot_type,
                *[word.removesuffix("s" * (slot_type == "<unit>")) for word in pair],
            )
            for slot_type, *pair in slots
        }
        name_pairs, other_pairs = (
            [pair for slot_type, *pair in slots if (slot_type == "<name>") == is_name]
            for is_name in (True, False)
        )
        is_one_to_one = (
            len(dict(name_pairs))
            == len({name for _, name in name_pairs})
            == len(name_pairs)
        )
        if (
            len(anchors) >= 4
            and is_one_to_one
            and 4 * len(dict(other_pairs)) >= 3 * len(other_pairs)
        ):
            covered |= matched
    return len(covered) if len(covered) >= min(13, len(item_words)) else 0


def test_generated_variants_match_brute_force(spark):
    questions = [
        make_question(),
        SHORT_QUESTION,
        ARITHMETIC_QUESTION,
        MONEY_TEMPLATE.format(5, 7, 9),
        MONEY_TEMPLATE.format(5, 7, 5),
        LAMP_TEMPLATE.format("watts"),
        "Bob has",
    ]
    rng = random.Random(0)

    def make_variant(question: str) -> str:
        for pattern, replacements in [
            ("[0-9]+", "3 5 nine"),
            ("Tom|Ann|Bob|Sue", "Raj Lee Tom"),
            ("miles|watts", "km amps"),
        ]:
            replace_prob = rng.choice([0, 0, 0.3, 1])
            question = re.sub(
                pattern,
                lambda match: (
                    rng.choice(replacements.split())
                    if rng.random() < replace_prob
                    else match[0]
                ),
                question,
            )
        words = [word if rng.random() < 0.97 else "oops" for word in question.split()][
            rng.choice([0, 0, 3, 8]) :
        ]
        return rng.choice([str, str, str.upper, str.title])(
            " ".join([rng.choice(["see", "7"]), *words])
        )

    texts = [make_variant(rng.choice(questions)) for _ in range(400)]
    pairs = [
        (doc_id, item_id, _count_covered_words(text, question))
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, "item_id int, text string", list(enumerate(questions))),
    )
    assert rows_of(leaks_df, "doc_id", "item_id", "matched_words") == [
        pair for pair in pairs if pair[2]
    ]


def test_common_prefix_does_not_generate_candidate_pairs(spark, monkeypatch):
    original_occurrences = decontamination._occurrences
    candidate_pairs = set()

    def spy_occurrences(hits_df):
        candidate_pairs.update(rows_of(hits_df, "doc_id", "item_id"))
        return original_occurrences(hits_df)

    monkeypatch.setattr(decontamination, "_occurrences", spy_occurrences)
    suffixes = [
        f" cause{i}".translate(str.maketrans("0123456789", "abcdefghij")) * 6
        for i in range(300)
    ]
    texts = [
        "which of the following is the most likely cause of" + suffix
        for suffix in suffixes
    ]
    benchmark_df = make_df(
        spark, "item_id int, text string", list(enumerate(texts[:100]))
    )
    leaks_df = find_leaks(make_documents_df(spark, texts[99:]), benchmark_df)
    assert rows_of(leaks_df, "doc_id", "item_id", "matched_words") == [
        (0, 99, 16)
    ] and candidate_pairs == {(0, 99)}


def test_tokenizes_corpus_once_without_python_udfs(
    spark, items, small_dir, capsys, monkeypatch
):
    def explain_and_store(df):
        if "doc_id" in df.columns:
            df.explain()
        return stored(df)

    monkeypatch.setattr(decontamination, "stored", explain_and_store)
    find_leaks(spark.read.parquet(f"{small_dir}/documents.parquet"), items).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_job_flags_all_verbatim_matches_with_few_false_positives(spark, sample_dir):
    docs, benchmark = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in benchmark)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
