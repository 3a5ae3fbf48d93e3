import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loadbay.llm import queries, queries_sql
from loadbay.llm.quality import (
    LINE_RULES,
    QualityRules,
    clean_documents,
    first_failed_rule,
    evaluate_quality,
)
from tests.llm.corpus import (
    assert_matches_sql,
    edge_case_rows,
    generate_prose,
    row_multiset,
    sample_rows,
    very_long_text,
    words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINE_CASES = {
    "A plain sentence.": None,
    'She said: "It works!"': None,
    "It ends here. Then a stray tail": None,
    "これは文です。次": None,
    "Нажмите кнопку Home, чтобы вернуться на главный экран телефона.": None,
    "请按下 Home 键返回主屏幕，然后重新打开应用程序。": None,
    "วันนี้อากาศดีมากและเราจะไปเที่ยวทะเลด้วยกัน": None,
    "ሰላም ለዓለም።": None,
    "If a > b and b > c then a wins.": None,
    "  ": None,
    "Home | About us | Products | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Read more »": "navigation",
    "Copyright 2020 Made-up Ltd. All Rights Reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "see www.example.com": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "free$$$ money### today.": "punctuation",
}


def reference_base_statistics(text):
    text, tokens = text or "", words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)


def reference_line_violation(line, rules=QualityRules()):
    is_prose = re.search(
        r"[.!?…][\"'”’»)\]]*(?:[ \t-\r]|\Z)|[。！？؟۔।॥։።។။།]|[\u0E00-\u0EFF]{20}", line
    )
    n_separators = sum(map(line.count, "|»·•" if is_prose else "|»·•>"))
    if re.sub(
        r"\A\W+|\W+\Z", "", line.lower()
    ) in rules.navigation_labels or 30 * n_separators >= max(len(line), 60):
        return "navigation"
    if len(line) <= 200 and any(
        phrase in line.lower() for phrase in rules.boilerplate_phrases
    ):
        return "boilerplate"
    if words(line) and (
        not is_prose or 100 * sum(map(line.count, "#*$%&|<>!")) > 12 * len(line)
    ):
        return "punctuation"
    return None


def verdict(text):
    violations = [
        (reference_line_violation(line), line) for line in (text or "").split("\n")
    ]
    lost_chars = sum(len(line) for violation, line in violations if violation)
    counts = (
        sum(violation == rule for violation, _ in violations) for rule in LINE_RULES
    )
    return (
        *counts,
        lost_chars,
        not reference_base_statistics(text)[-1] and 100 * lost_chars <= 40 * len(text),
    )


def test_evaluate_quality_matches_reference(documents, sample_dir):
    rows = [
        *sample_rows(sample_dir),
        *edge_case_rows(),
        (-1, very_long_text()),
        (-2, "\n".join([*LINE_CASES, generate_prose(0, 99)])),
    ]
    rule_count_columns = (f"n_{rule}_lines" for rule in LINE_RULES)
    actual = row_multiset(
        evaluate_quality(documents(rows)),
        "doc_id",
        *rule_count_columns,
        "lost_chars",
        "kept",
    )
    assert actual == Counter((doc_id, *verdict(text)) for doc_id, text in rows)


def test_line_rules(documents):
    lines = documents(list(enumerate(LINE_CASES))).withColumn(
        "rule", first_failed_rule(col("text"))
    )
    assert dict(row_multiset(lines, "text", "rule").elements()) == LINE_CASES


def test_base_statistics_of_edge_case_and_repetitive_texts(awkward_docs, documents):
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r", "\t"], k=n)))
        for n in range(0, 400, 3)
    ]
    for rows, docs in (
        (edge_case_rows(), awkward_docs),
        (random_rows, documents(random_rows)),
    ):
        expected = Counter(
            (doc_id, *reference_base_statistics(text)) for doc_id, text in rows
        )
        assert row_multiset(evaluate_quality(docs), "doc_id", *BASE_COLUMNS) == expected


def test_drops_failing_lines_and_documents_over_max_lost_percent(documents):
    text = generate_prose(0, 100)
    menu = "Home | News | Sport | Weather"
    links = generate_prose(1, 150).replace(" ", " | ")
    rows = [
        (1, f"{text}\n\n{text[:90]}."),
        (2, f"{menu}\n{text}\nAll rights reserved."),
        (3, f"{text}\n{links}"),
    ]
    cleaned = clean_documents(
        documents([*rows, (4, None), (5, "Too short.")]).withColumn("n_chars", lit(0))
    )
    assert row_multiset(cleaned, *cleaned.columns) == Counter(
        [(*rows[0], len(rows[0][1])), (2, text, len(text))]
    )
    assert (
        clean_documents(documents(rows), QualityRules(max_lost_percent=90)).count() == 3
    )


def test_preserves_extra_columns_and_handles_empty_table(awkward_docs):
    cleaned = clean_documents(awkward_docs)
    assert cleaned.columns == awkward_docs.columns
    assert set(row_multiset(cleaned, "kept", "n_words", "found", "document")) == {
        ("mine",) * 4
    }
    assert clean_documents(awkward_docs.limit(0)).count() == 0


def test_query_matches_sql_and_quality_labels(spark, larger_sample_dir):
    result = queries.quality_verdicts(spark, larger_sample_dir)
    assert_matches_sql(result, queries_sql.BASE_STATISTICS, larger_sample_dir)
    labels = dict(sample_rows(larger_sample_dir, "labels", ("doc_id", "quality")))
    rows = result.where("NOT base_failed").collect()
    predictions_and_labels = [
        (row.kept, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    assert sum(
        prediction == label for prediction, label in predictions_and_labels
    ) / len(predictions_and_labels) == pytest.approx(1, abs=0.02)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Arrow" not in plan
