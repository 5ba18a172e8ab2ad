"""Test that verbatim and reparameterised benchmark items are flagged, and near misses are not."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from boxwright.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from boxwright.llm.queries import benchmark_contamination
from boxwright.llm.templates import LITERAL, NAME, NUMBER, UNIT, Templates
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_dir,
    read_sample_table,
)
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame

# Synthetic benchmark data.
PROBLEM_TEMPLATE = (
    "{a} walks {x} {unit} to school and {b} walks {y} {unit} to the park every day. "
    "If {a} walks those {x} {unit} again, how much farther than {b} has she gone?"
)
ORIGINAL_PROBLEM = PROBLEM_TEMPLATE.format(a="Mia", b="Tom", x="3", y="two", unit="km")
SHORT_QUESTION = "what is the largest planet of our solar system?"
NUMERIC_TEXT = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_PROBLEM),
    (1, ORIGINAL_PROBLEM),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, None),
    (5, ""),
    (None, "no"),
]


def test_infers_slot_types():
    text = "The Émile Zola ran 1,200.5km, not two “miles”. A NASA hour"
    kinds = [LITERAL, NAME, LITERAL, NUMBER, UNIT, LITERAL, NUMBER, UNIT] + [
        LITERAL
    ] * 3
    assert Templates.of(pa.array([text])).kinds.tolist() == kinds


def test_multi_token_number_is_one_slot_with_distinct_value():
    numbers = ["five", "twenty-five", "forty five", "3/4", "4/3", "9:30", "2.5 million"]
    numbers += [
        "two hundred thirty one",
        "one hundred thirty one",
        "twenty",
        "one",
        "dozen",
    ]
    templates = Templates.of(pa.array(numbers))
    assert templates.offsets.tolist() == list(range(len(numbers) + 1))
    assert set(templates.kinds) == {NUMBER} and len(set(templates.values)) == len(
        numbers
    )


@pytest.mark.parametrize(
    "text", ["one two three", "ten, twenty, thirty", "1 2 3", "1: 2 / 3"]
)
def test_consecutive_numbers_are_separate_slots(text):
    assert Templates.of(pa.array([text])).kinds.tolist() == [NUMBER] * 3


def test_detects_leaks_despite_pronoun_and_plural_changes(spark):
    question = "{} rode {} on {} bike, then {} pushed it for {}. How many {} did {} cover per {}?"
    item = question.format(
        "Mia", "8 km", "her", "she", "2 km", "kilometers", "she", "hour"
    )
    texts = [
        question.format(
            "Miles", "forty-two feet", "his", "he", "1/2 foot", "feet", "he", "day"
        ),
        # Same phrasing, but the question asks for a different unit than the one given.
        question.format("Tom", "9 miles", "his", "he", "1 mile", "feet", "he", "day"),
    ]
    flagged = flag_contamination(
        documents(texts), frame([(1, item)], "item_id INT, text STRING")
    )
    actual = [(row.coverage, row.reparameterised) for row in sorted(flagged.collect())]
    assert actual == [(1, True), (0, False)]


def test_flags_leaks_but_not_near_misses(spark):
    filler = " ".join(prose(0, 30_000))
    variant = PROBLEM_TEMPLATE.format(
        a="Anna Lee", b="José", x="12.5", y="40", unit="miles"
    )
    verbatim = ([1], False)
    reparameterised = ([1], True)
    clean = ([], False)
    cases = [
        (ORIGINAL_PROBLEM, verbatim),
        (f"{filler} {ORIGINAL_PROBLEM}", verbatim),
        (ORIGINAL_PROBLEM.lower(), verbatim),
        (ORIGINAL_PROBLEM.upper().replace(" ", " \n "), verbatim),
        (" ".join(ORIGINAL_PROBLEM.split()[4:17]), verbatim),
        (f"Homework: {variant} Show your work.", reparameterised),
        (f"So {SHORT_QUESTION} Jupiter. {NUMERIC_TEXT}", ([2, 3], False)),
        (" ".join(ORIGINAL_PROBLEM.split()[4:16]), clean),
        # Same phrasing, but one name fills both roles, or a distance changes midway.
        (PROBLEM_TEMPLATE.format(a="Ben", b="Ben", x="7", y="8", unit="feet"), clean),
        (variant.replace("those 12.5", "those 9"), clean),
        ("2 4 6 8 10 12 14 16 18 20 22 24 26 28", clean),
        *((text, clean) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, text, "clash") for doc_id, (text, _) in enumerate(cases)]
    flagged = flag_contamination(
        frame(rows, f"{DOCUMENTS_SCHEMA}, digest STRING"),
        frame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    actual = sorted(flagged.collect())
    assert [(row.item_ids, row.reparameterised) for row in actual] == [
        expected for _, expected in cases
    ]
    assert all(
        row.contaminated == bool(row.item_ids) and row.digest == "clash"
        for row in actual
    )
    assert (actual[0].coverage, actual[5].coverage, actual[-1].coverage) == (1, 1, 0)


def collect_contamination_flags(texts, items, *columns):
    flagged = flag_contamination(
        documents(texts), frame(enumerate(items), BENCHMARK_SCHEMA)
    )
    return [row[1:] for row in sorted(flagged.select("doc_id", *columns).collect())]


def test_detects_short_name_heavy_and_unsegmented_items(spark):
    chinese = "一辆火车每小时行驶六十公里，从甲城到乙城需要四个小时，请问两座城市之间的距离是多少公里？"
    items = [
        "Which gas do green plants absorb?",
        "Did Franklin Delano Roosevelt meet Winston Churchill in New York City?",
        chinese,
        "Who wrote Hamlet?",
        "Name three.",
    ]
    texts = [f"Quiz Time {item} Good Luck" for item in items[:4]]
    texts += [f"老师问{chinese}大家都不知道", f"他说{chinese[5:35]}", "name THREE"]
    texts += [
        "Name three of them.",
        "Who wrote Macbeth?",
        "which gas do green",
        chinese[:15],
    ]
    actual = [ids for (ids,) in collect_contamination_flags(texts, items, "item_ids")]
    assert actual == [[0], [1], [2], [3], [2], [2], [4], [], [], [], []]


def test_shared_instruction_alone_matches_no_item(spark):
    instruction = (
        "Read the following problem with care and then give only the letter of the best"
    )
    items = [
        f"{instruction} option. {' '.join(prose(n, 4 + n % 20))}?" for n in range(300)
    ]
    texts = [
        f"{instruction} option. {' '.join(prose(n + 0.5, 30))}" for n in range(200)
    ]
    texts += [items[0], " ".join(prose(19, 23))]
    actual = collect_contamination_flags(
        texts, items, "contaminated", "item_ids", "n_sharing"
    )
    assert actual == [(False, [], 300)] * 200 + [(True, [0], 300), (True, [19], 0)]
    assert (
        find_leaks(documents(texts), frame(enumerate(items), BENCHMARK_SCHEMA)).count()
        == 203
    )


def test_items_sharing_a_template_are_matched_as_a_group(spark):
    items = [
        PROBLEM_TEMPLATE.format(a="Mia", b="Tom", x=n, y=n + 1, unit="km")
        for n in range(50)
    ]
    texts = [
        items[7],
        PROBLEM_TEMPLATE.format(a="Ann", b="Joe", x=99, y=5, unit="miles"),
    ]
    actual = collect_contamination_flags(
        texts, [*items, items[7].upper()], "item_ids", "reparameterised", "n_sharing"
    )
    assert actual == [([7], False, 50), ([], True, 50)]


def test_reparameterised_detection_matches_sliding_window_reference(spark):
    slot_values = [["3", "17", "250"], ["Mia", "Tom", "Zoe"], ["km", "kg", "mph"]]
    rng = random.Random(0)

    def slot_type(word):
        return next((n for n, words in enumerate(slot_values) if word in words), word)

    def fill_template(template):
        return re.sub(
            r"\d", lambda slot: rng.choice(slot_values[int(slot[0])]), template
        ).split()

    def is_leaked(item, text):
        windows_by_offset = defaultdict(list)
        for i in range(len(item) - 7):
            for j in range(len(text) - 7):
                if list(map(slot_type, item[i : i + 8])) == list(
                    map(slot_type, text[j : j + 8])
                ):
                    windows_by_offset[j - i].append(
                        list(zip(item[i : i + 8], text[j : j + 8]))
                    )
        for windows in windows_by_offset.values():
            pairs = {pair for window in windows for pair in window}
            names = [text_word for _, text_word in pairs if slot_type(text_word) == 1]
            is_consistent = len(dict(pairs)) == len(pairs) and len(set(names)) == len(
                names
            )
            if (
                sum(
                    is_consistent or all(a == b for a, b in window)
                    for window in windows
                )
                >= 6
            ):
                return True
        return False

    pattern = " ".join(
        f"{{}} {{}} {{}} {slot}" for slot in ["1", "0 2", "1", "0", "0 2", "1"]
    )
    templates = [pattern.format(*prose(f"template {n}", 18)) for n in range(8)]
    items = list(map(fill_template, templates))
    texts = []
    for n in range(300):
        words = fill_template(templates[n % 8])[rng.randrange(12) :][
            : rng.randint(10, 26)
        ]
        # Drop a leading unit: without its number it would be parsed as an ordinary word.
        texts.append(
            prose(n / 7, 5) + words[slot_type(words[0]) == 2 :] + prose(n / 9, 5)
        )
    expected = [
        [n for n, item in enumerate(items) if is_leaked(item, text)] for text in texts
    ]
    actual = collect_contamination_flags(
        *([" ".join(words) for words in corpus] for corpus in (texts, items)),
        "item_ids",
    )
    assert [ids for (ids,) in actual] == expected and 50 < sum(
        map(bool, expected)
    ) < 250


def test_filters_by_text_regardless_of_null_or_duplicate_ids(spark):
    rows = [
        (None, SHORT_QUESTION),
        (None, "fine"),
        (1, SHORT_QUESTION),
        (1, "fine"),
        (2, None),
        (2, None),
    ]
    clean_df = drop_contaminated(
        frame(rows, DOCUMENTS_SCHEMA), frame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        clean_df.collect(), [row for row in rows if row[1] != SHORT_QUESTION]
    )


def test_sample_data_flags_match_13_gram_overlap(spark):
    def word_ngrams(text):
        words = text.lower().replace(".", "").replace(",", "").split()
        return set(zip(*(words[n:] for n in range(13))))

    benchmark_ngrams = set().union(
        *map(word_ngrams, read_sample_table("benchmark").text)
    )
    flags = (
        benchmark_contamination(spark, sample_dir())
        .toPandas()
        .merge(read_sample_table("documents"))
    )
    assert flags.contaminated.tolist() == [
        bool(word_ngrams(text) & benchmark_ngrams) for text in flags.text
    ]
    assert flags.contaminated.any()
