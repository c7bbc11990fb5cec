"""Small input tables of edge-case rows. All values, including the malformed CSV lines, are synthetic."""

import csv
import io
import random

from staycast.sources.schemas import LOG_FIELDS, SPLITS

NAN = float("nan")
HOT_KEY_ACCOUNT = -7
ACCOUNTS = [HOT_KEY_ACCOUNT, *range(1, 70), 2**40]
# Category values that differ only in case or whitespace, or that need quoting as a CSV field or a column name.
SERVERS = ["ao", "AO", "ao ", "", "ad", "az", "az", "ev.1", "nan", None]
ITEMS = [
    "spell",
    "accessory",
    "map, sealed",
    'a "lucky" `charm`',
    "élixir\\",
    "two\nlines",
    "\U0001f5e1",
    "￮",
    None,
]
NUMERIC_EDGE_CASES = [
    "+5",
    "007",
    "-0",
    " 5",
    "5 ",
    "1e2",
    "1.",
    ".5",
    ".",
    "1e",
    "1d",
    "0x1p3",
    "NaN",
    "Infinity",
    "1e999",
    "٣",
]
INTEGER_BOUNDARIES = [
    str(2**31 - 1),
    str(2**31),
    str(-(2**31)),
    str(2**63 - 1),
    str(2**63),
    "9" * 400,
]


def make_edge_case_tables(seed=1):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    row_counts = {
        "activity": 900,
        "payment": 150,
        "trade": 400,
        "combat": 300,
        "pledge": 300,
    }
    logs = {
        log: [_random_log_row(rng, log) for _ in range(row_count)]
        for log, row_count in row_counts.items()
    }
    logs["activity"] = [
        row for row in logs["activity"] if _is_active(row["acc_id"], row["day"])
    ]
    for rows in logs.values():
        rows += [
            {**row, "arrival_day": row["arrival_day"] + rng.choice([0, 1])}
            for row in rng.sample(rows, 20)
        ]

    labelled_ids = [
        account
        for account in ACCOUNTS
        if _default_split(account) == "train" and account != 5
    ] + [900]
    labels = [
        {
            "acc_id": account,
            "survival_time": rng.choice(
                [1, 6, 7, 13, 20, 36, 43, 50, 62, 63, 64, 64, None]
            ),
            "amount_spent": rng.choice(
                [0.0, 0.0, 0.0, 0.25, 0.25, 0.75, 1.5, 2.0, 0.5, NAN, None]
            ),
        }
        for account in labelled_ids
    ]
    submissions = {
        "whole": labelled_ids,
        "Whole": labelled_ids,
        "whole ": labelled_ids[3:],
        "strangers": [*labelled_ids, 901, 901],
        "swapped": [*labelled_ids[1:], 902],
        "répété": [*labelled_ids[1:], labelled_ids[1]],
    }
    forecasts = [
        {
            "acc_id": account,
            "submission": name,
            "survival_time": rng.choice(
                [1.0, 10.5, 21.0, 35.0, 64.0, 80.0, 7.0, NAN, None]
            ),
            "amount_spent": rng.choice(
                [0.0, 0.01, 0.2, 0.5, 3.0, -0.5, 1.0, NAN, None]
            ),
        }
        for name, accounts in submissions.items()
        for account in accounts
    ]
    score_keys = [
        {"acc_id": account, "fold": fold}
        for account in [*ACCOUNTS, 903]
        for fold in range(5)
    ]
    return {
        **{f"{log}_log": rows for log, rows in logs.items()},
        "log_lines": _make_log_lines(rng, logs),
        "account_labels": labels,
        "submitted_forecasts": forecasts,
        "legacy_class_scores": [
            {**key, "class_probs": _random_probabilities(rng)}
            for key in rng.sample(score_keys, 200)
        ],
        "legacy_spend_scores": [
            {**key, "total_spend": rng.choice([-9.0, 0.0, 2.5, 14.0, NAN, None])}
            for key in rng.sample(score_keys, 200)
        ],
    }


def csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _default_split(account):
    return ("train", "train", "train", "test1", "test2")[account % 5]


def _is_active(account, day):
    """Return whether the account is active on this day. Some accounts never play, start late or churn early."""
    return not (
        account % 17 == 0
        or (account % 7 == 1 and day < 22)
        or (account % 11 == 0 and day > 14)
    )


def _random_log_row(rng, log):
    def random_account():
        return HOT_KEY_ACCOUNT if rng.random() < 1 / 3 else rng.choice(ACCOUNTS)

    account = random_account()
    day = rng.choice([*range(1, 29), *range(1, 29), -7, -1, 0, 29, 30])
    split = (
        rng.choice(SPLITS)
        if account in (HOT_KEY_ACCOUNT, 2, 3)
        else _default_split(account)
    )
    choices = {
        "acc_id": [account],
        "day": [day],
        "source_acc_id": [account] * 9 + [None],
        "target_acc_id": [
            random_account(),
            random_account(),
            account + 5,
            account,
            None,
        ],
        "server": SERVERS + (["only here"] if split == "test1" else []),
        "item_type": ITEMS,
        "time": ["09:15:00", "9:05:00", "23:59:59", "n", None],
        "playtime": [0.0, 0.0, 12.5, 60.0, 240.25, NAN, None],
        "bigint": [1, 2, 3, 2**50, None],
        "int": [0, 1, 5, 127, None],
        "double": [0.0, -0.0, 0.25, -0.25, 3.5, 1024.0, NAN, None],
        "string": ["0", "1", None],
    }
    row = {
        name: rng.choice(choices.get(name) or choices[dtype])
        for name, dtype in LOG_FIELDS[log].items()
    }
    return {
        **row,
        "split": split,
        "arrival_day": day + rng.choice([0, 0, 0, 3, 20, 40]),
    }


def _random_probabilities(rng):
    probs = [rng.choice([0.0, 0.05, 0.2]) for _ in range(11)]
    return rng.choice(
        [probs] * 9
        + [None, [], probs[:10], [*probs, 0.9], [None, *probs[1:]], [*probs[1:], NAN]]
    )


def _make_log_lines(rng, logs):
    lines = []
    for log, rows in logs.items():
        for row in rows[:120]:
            name = f"{row['split']}_{log}.csv"
            fields = [
                "" if row[column] is None else str(row[column])
                for column in LOG_FIELDS[log]
            ]
            corruption_mode = rng.randrange(8)
            if corruption_mode < 3:
                fields[rng.randrange(len(fields))] = rng.choice(
                    [*NUMERIC_EDGE_CASES, *INTEGER_BOUNDARIES, "", "", "", ""]
                )
            elif corruption_mode == 3:
                fields = rng.choice([fields[:-1], [*fields, ""], fields * 300])
            lines.append(
                (name, csv_line(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])))
            )
        lines += [
            (name, text)
            for text in (None, "", " ", ",".join(LOG_FIELDS[log]), lines[-1][1])
        ]
        lines += [
            (bad_name, "1,1,1")
            for bad_name in (
                name.title(),
                f"{name}.bak",
                f"{name}\n",
                f"test3_{log}.csv",
            )
        ]
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(lines)
    ]
