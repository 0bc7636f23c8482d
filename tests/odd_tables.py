"""Small synthetic test tables covering nulls, duplicates, ties and malformed text."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

WORDS = (
    "the a of and not no never hardly good bad great harbor ship river plan running runs don't don’t "
    "sooo x 42 b2b well-made café cafe\u0301 布星 зелтор NA GOOD Harbor snake_case infrequent"
).split()
SEPARATORS = (
    " ",
    " ",
    " ",
    " ",
    ", ",
    ". ",
    "! ",
    "?  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\u00a0",
    "\u200b",
    " #",
    " @",
    "\x07",
)
TEXTS = (
    None,
    "",
    " ",
    "NA",
    "!!!",
    "word",
    "\ufeffThe harbor",
    "not",
    "🙂🙂",
    "see HTTP://example.test",
    "a'" * 3000 + "a",
    "Same again. Same again. same again",
    " ".join(["ship ship"] * 25),
    "red sail " * 30,
    "deep river bank " * 30,
)
RECORDS = (
    "V1,Clothing ID,Age,Title,Review Text,Rating",
    '1,7, 34.5 ,"A ""fine"", warm coat","two\nlines",5',
    '2,NA,"NA",,"",forty',
    "",
    "3,7,1,too,few",
    "4,7,1,one,too,many,5",
    '5,7,1,"unclosed,text,5',
    '6,7,1,stray"quote,text,5',
    '"7" ,7,1,space after a quote,text,5',
    "x8,7,1,bad id,text,5",
    "1234567890123456789,7,1,id too long,text,5",
    '-9.,"-0.7",1e3, kept as is ,"""",5\n',
    ",,,,,",
)
TAGGED_SENTENCES = (
    None,
    [],
    [(None, "noun"), ("x", "?")],
    *[[("Good", "adjective"), ("ship", "noun")]] * 3,
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def make_texts(count: int, max_words: int) -> list[str | None]:
        def random_text() -> str:
            return "".join(
                rng.choice(WORDS) + rng.choice(SEPARATORS)
                for _ in range(rng.randint(1, max_words))
            )

        return [*TEXTS, *TEXTS[-3:], *(random_text() for _ in range(count))]

    def random_timestamp() -> datetime:
        return datetime(2024, rng.randint(1, 4), 1, tzinfo=UTC) + timedelta(
            minutes=rng.choice([-1, 0, 1])
        )

    def random_probability() -> float | None:
        return rng.choice(
            [
                None,
                float("nan"),
                -1.0,
                1.5,
                0.0,
                -0.0,
                1.0,
                0.5,
                0.5,
                0.25,
                0.75,
                rng.random(),
            ]
        )

    reviews = [
        {
            "review_id": review_id,
            "clothing_id": rng.choice([731, 731, 731, None, 1, 2, review_id]),
            "age": rng.choice(
                [None, "34", " 34 ", "34.5", "forty", "-1", "NA", "34\n"]
            ),
            "title": rng.choice([None, "", "NA", "NAVY", " "]),
            "review_text": text,
            "rating": rng.choice([None, 0, 10, 1, 3, 5, 5, 5]),
            "posted_at": rng.choice([None, random_timestamp(), random_timestamp()]),
            "received_at": random_timestamp(),
        }
        for review_id, text in enumerate(make_texts(60, 30), -3)
    ]
    messages = [
        *make_texts(60, 12),
        "é" * 100 + " one",
        "É" * 100 + " two",
        "🙂" * 99 + "a",
        "🙂" * 99 + "b",
        *["Auto reply"] * 40,
    ]
    cases = [
        {"case_id": case_id, "actual": rng.choice(["yes", "no", "no", "YES", None])}
        | {
            "p_svm": random_probability(),
            "p_boost": random_probability(),
            "p_bayes": rng.choice([0.0, 1.0]),
            "p_logit": None,
        }
        for case_id in range(90)
    ]
    lexicon = [
        ("good", "polarity", "positive", None),
        ("good", "polarity", "negative", None),
        ("bad", "polarity", "negative", None),
        ("bad", "polarity", "negative", 1),
        ("ship", "polarity", None, None),
        ("good", "emotion", "joy", None),
        ("good", "emotion", "positive", None),
        ("no", "emotion", "fear", None),
        ("good", "valence", None, 3),
        ("good", "valence", "positive", 3),
        ("good", "valence", None, 1),
        ("bad", "valence", None, -3),
        ("plan", "valence", None, 0),
        ("great", "valence", None, None),
        ("unheard", "business", "legal", None),
    ]
    stop_words = [
        ("the", "basic"),
        ("the", "basic"),
        ("the", "wide"),
        ("a", "basic"),
        ("don't", "basic"),
        ("not", "wide"),
    ]
    vectors = [
        None,
        [],
        [1.0] * 63,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
        *[[0.5] * 64] * 3,
        [0.0] * 64,
    ]
    return {
        "speeches": [
            {
                "speech_id": speech_id,
                "file_name": f"talk {speech_id}.txt",
                "modified_at": random_timestamp(),
                "text": text,
            }
            for speech_id, text in enumerate(make_texts(25, 120), -2)
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(make_texts(20, 60))
        ],
        "movie_reviews": [
            {"review_key": f"m{i}", "review": text}
            for i, text in enumerate(make_texts(60, 15))
        ],
        "job_titles": [
            {
                "posting_id": posting_id,
                "category": rng.choice([None, "trades", "o'ffice"]),
                "jobtitle": text,
            }
            for posting_id, text in enumerate(
                [*make_texts(40, 8), "\u212aitchen help", *["Good teacher"] * 5]
            )
        ],
        "reviews": reviews + reviews[:5] + reviews[-1:] * 40,
        "review_export": [
            {"record_id": record_id, "file_name": "export.csv", "record_text": text}
            for record_id, text in enumerate(RECORDS + RECORDS[:2])
        ],
        "sms_train": [
            {
                "message_id": message_id,
                "target": rng.choice(["yes", "yes", "no", "no", "no", "Yes", "", None]),
                "message": text,
                "sent_at": rng.choice([None, random_timestamp()]),
            }
            for message_id, text in enumerate(messages)
        ],
        "sms_score": [
            {"message_id": message_id, "message": text}
            for message_id, text in enumerate(make_texts(10, 12))
        ],
        "scored_cases": cases + cases[:1] * 45,
        "sentiment_lexicon": [
            dict(zip(("word", "lexicon", "sentiment", "score"), row)) for row in lexicon
        ],
        "stop_words": [{"word": word, "list_name": name} for word, name in stop_words],
        "tagged_sentences": [
            {
                "sentence_id": sentence_id,
                "tokens": tokens
                and [dict(zip(("word", "word_class"), token)) for token in tokens],
            }
            for sentence_id, tokens in enumerate(TAGGED_SENTENCES)
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
        "employees": [
            {
                "employee_id": employee_id,
                "attrition": rng.choice(["Yes", "No", "No", "yes", None]),
                "age": rng.choice([None, 20, 30, 60]),
                "standard_hours": 40,
                "environment_satisfaction": rng.choice([None, "Low", "it's ${odd}"]),
                "job_role": f"role {employee_id}",
            }
            for employee_id in range(80)
        ],
    }
