"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed lines are intentional. Addresses, values and timestamps
have low cardinality, so ties, duplicates, cycles and boundary values are common. The data is also
skewed: one address, block, scam and line each account for about a third of their table.
"""

from __future__ import annotations

import json
from random import Random

from tests.support import (
    COIN,
    DAY,
    NEW_YEAR_2017,
    to_utc_datetime,
    block_line,
    scam_line,
    transaction_line,
)

# 02:30 on this date falls in the daylight saving time gap in New York.
DST_GAP_TIMESTAMP = 1_489_285_800

VALID_ADDRESSES = [f"0x{number * 7919:040x}" for number in range(1, 25)]
EDGE_CASE_ADDRESSES = [
    "",
    " ",
    f" {VALID_ADDRESSES[1]} ",
    VALID_ADDRESSES[2].upper(),
    "Ünï",
    "ünï",
    "😀",
    "￮",
    "null",
    "\\N",
]
EDGE_CASE_ADDRESSES += ['"', '""', 'a"b\\', "#hash", "\ttab", "address"]
ADDRESSES = VALID_ADDRESSES + EDGE_CASE_ADDRESSES
AMOUNTS = [COIN] * 8 + [
    0,
    1,
    9 * COIN,
    10**30,
    -COIN,
    "2.5",
    "-2.5",
    "1.5e+18",
    " 7 ",
    "+3",
]
INVALID_NUMBERS = ["", "nan", "0x1f", "1_0", "٣", "1e38", "5 5"]
SIGNATURES = [f"0x{number:08x}" for number in range(0xA0, 0xAA)]
BOUNDARY_TIMESTAMPS = [
    0,
    NEW_YEAR_2017 - 1,
    NEW_YEAR_2017,
    NEW_YEAR_2017 + 7 * DAY,
    DST_GAP_TIMESTAMP,
]
BOUNDARY_TIMESTAMPS += [NEW_YEAR_2017 + days * DAY for days in (20, 63, 150, 400, 600)]
DELAYS = [
    0,
    0.5,
    3_600,
    3_600,
    DAY,
    7 * DAY,
    7 * DAY + 0.5,
    7 * DAY + 1,
    90 * DAY,
    -30 * DAY,
]
BLOCK_COUNT = 40


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    scam_lines = _as_line_table(rng, _scams(rng))
    return {
        "transaction_lines": _as_line_table(rng, _generate_transactions(rng)),
        "block_lines": _as_line_table(rng, _generate_blocks(rng)),
        "contract_lines": _as_line_table(rng, _generate_contracts(rng)),
        "scam_lines": [(line_id, line) for line_id, _, line in scam_lines],
        "scam_feed": _generate_fetches(rng),
        "report_files": _generate_report_files(rng),
    }


def _choose_skewed(rng: Random, choices: list) -> object:
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _maybe_inject_edge_case(
    rng: Random, value: object, edge_cases: list = INVALID_NUMBERS
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else value


def _random_event_time(rng: Random) -> int:
    return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(
        [0, 0, 1, 899, 900, 1_800, 1_801, 3_601, 5_401]
    )


def _random_delivery_time(rng: Random, event_time: int) -> float:
    return max(event_time + rng.choice(DELAYS), DAY)


def _as_line_table(rng: Random, lines: list[tuple[float, str]]) -> list[tuple]:
    malformed_lines = [
        (delivery_time, malformed_line)
        for delivery_time, line in rng.sample(lines, 3)
        for malformed_line in (
            None,
            "",
            line[: len(line) // 2],
            line + line,
            f'{line},"x,y"',
        )
    ]
    duplicates = rng.sample(lines, len(lines) // 10) + [lines[0]] * (len(lines) // 2)
    rows = lines + malformed_lines + duplicates
    rng.shuffle(rows)
    return [
        (line_id, to_utc_datetime(delivery_time), line)
        for line_id, (delivery_time, line) in enumerate(rows, 1)
    ]


def _generate_transactions(rng: Random) -> list[tuple[float, str]]:
    token_amounts = [0, 5, 2**64, 10**38 - 1, 10**38, 2**128, 2**256 - 1]
    transfers = [f"0xa9059cbb{0xABC:064x}{amount:064x}" for amount in token_amounts]
    calldata = [
        "0x",
        "",
        "0xa0",
        "0x000000A1ff",
        "0X000000a1",
        *SIGNATURES[:3],
        *transfers,
    ]
    calldata += [
        transfers[1].upper(),
        transfers[1] + "00",
        transfers[1][:-1],
        f" {transfers[1]}",
    ]
    lines = []
    for i in range(1_500):
        event_time = _random_event_time(rng)
        block_number = _choose_skewed(rng, list(range(BLOCK_COUNT + 3)))
        line = transaction_line(
            hash=_maybe_inject_edge_case(
                rng, f"0x{i:x}", ["", "0x1", "0x2", f"0x{i // 2:x}"]
            ),
            nonce=_maybe_inject_edge_case(
                rng, rng.randrange(-1, 40), [*INVALID_NUMBERS, 2**63 - 1, 2**63]
            ),
            block_hash=_maybe_inject_edge_case(
                rng, f"b{block_number}", ["", f"rival{block_number}"]
            ),
            block_number=_maybe_inject_edge_case(rng, block_number),
            transaction_index=_maybe_inject_edge_case(rng, rng.randrange(3)),
            from_address=rng.choice(ADDRESSES),
            to_address=_choose_skewed(rng, ADDRESSES),
            value=_maybe_inject_edge_case(rng, rng.choice(AMOUNTS)),
            gas=_maybe_inject_edge_case(
                rng, rng.choice([0, -5, 21_000, 21_000, 90_000, "5.0"])
            ),
            gas_price=_maybe_inject_edge_case(
                rng, rng.choice([0, -1, *[10] * 6, 20, 99, 100, 10**25])
            ),
            input=rng.choice(calldata),
            block_timestamp=_maybe_inject_edge_case(
                rng,
                event_time,
                [*INVALID_NUMBERS, -1, 253_402_300_800, f" +{event_time}"],
            ),
        )
        lines.append((_random_delivery_time(rng, event_time), line))
    return lines


def _generate_blocks(rng: Random) -> list[tuple[float, str]]:
    main_chain = [
        (f"b{n}", n, f"b{n - 1}") for n in range(BLOCK_COUNT) if n not in (7, 8, 30)
    ]
    fork_blocks = [(f"rival{n}", n, f"b{n - 1}") for n in (3, 12, 20, 29, 39)]
    fork_blocks += [
        (f"rival{n}", n, f"rival{n - 1}") for n in (13, 14, 15, 16, 17, 25, 30)
    ]
    edge_case_blocks = [
        ("far", 2**62, ""),
        ("below", -5, "b0"),
        ("", 4, "b3"),
        ("unnumbered", "x", "b1"),
    ]
    lines = []
    for block_hash, block_number, parent_hash in [
        *main_chain,
        *fork_blocks,
        *edge_case_blocks,
        *rng.sample(main_chain, 5),
    ]:
        event_time = _random_event_time(rng)
        line = block_line(
            number=block_number,
            hash=block_hash,
            parent_hash=parent_hash,
            miner=_choose_skewed(rng, [*VALID_ADDRESSES[:8], *EDGE_CASE_ADDRESSES[:6]]),
            difficulty=_maybe_inject_edge_case(rng, 10**20),
            total_difficulty=_maybe_inject_edge_case(rng, 10**37),
            size=rng.choice([0, -100, 100, 100, 200]),
            gas_limit=_maybe_inject_edge_case(
                rng, rng.choice([0, 100, 100, 2**63 - 1])
            ),
            gas_used=_maybe_inject_edge_case(
                rng, rng.choice([-1, 0, 9, 10, 90, 100, 150, 2**62])
            ),
            block_time=_maybe_inject_edge_case(rng, event_time),
            transaction_count=_maybe_inject_edge_case(rng, rng.choice([0, 18, 20, 22])),
        )
        lines.append((_random_delivery_time(rng, event_time), line))
    return lines


def _generate_contracts(rng: Random) -> list[tuple[float, str]]:
    lines = []
    for address in [
        *VALID_ADDRESSES[:16],
        *VALID_ADDRESSES[:6],
        *EDGE_CASE_ADDRESSES,
        "unused",
        f'"{VALID_ADDRESSES[20]}"',
        '"a""b\\"',
    ]:
        signatures = rng.sample(SIGNATURES, rng.choice([0, 1, 1, 1, 7, 8, 9]))
        signatures_csv = ",".join(signatures)
        signatures_field = (
            f'"{signatures_csv},,{signatures[0]}"'
            if len(signatures) > 1
            else signatures_csv
        )
        bytecode = rng.choice(
            ["", "0x", "0x60", "0x60", '"0x60"', "0x6A", "0x6a", "0x" + "é" * 30_000]
        )
        flags = rng.choices(["True", "FALSE", "", "yes", " true"], k=2)
        block_number = _maybe_inject_edge_case(rng, rng.choice([3, 3, 7, 12, 99]))
        lines.append(
            (
                _random_event_time(rng) + DAY,
                ",".join(
                    [address, bytecode, signatures_field, *flags, str(block_number)]
                ),
            )
        )
    return [(DAY, f"{VALID_ADDRESSES[0]},0x60,,,,3"), *lines]


def _scams(rng: Random) -> list[tuple[float, str]]:
    urls = [
        "",
        "HTTP://WWW.A.test/x",
        "a.test:80",
        "https://www.www.b.test?x",
        "www.",
        "Ü.test#",
    ]
    urls += ["ü.test", "ftp://c.test", *(f"http://only{i}.test" for i in range(60))]
    categories = ["Phishing", "Scamming", "Fake ICO", "phishing", ""]
    return [
        (
            DAY,
            scam_line(
                scam_id=_choose_skewed(
                    rng, ["431", "0431", "", *map(str, range(1, 25))]
                ),
                url=rng.choice(urls),
                category=rng.choice(categories),
                address=address,
                status=rng.choice(["Active", "Offline", ""]),
            ),
        )
        for address in [
            *VALID_ADDRESSES[:8],
            *VALID_ADDRESSES[:4],
            *EDGE_CASE_ADDRESSES[:5],
            "",
            *(f"unpaid{n}" for n in range(12)),
        ]
    ]


def _generate_fetches(rng: Random) -> list[tuple]:
    def generate_nullable_array(choices: list) -> list | None:
        return _maybe_inject_edge_case(
            rng, rng.choices(choices, k=rng.randrange(4)), [None]
        )

    fetches = [
        (
            fetch_id,
            to_utc_datetime(
                rng.choice(BOUNDARY_TIMESTAMPS[1:]) + rng.choice([0, 0.5, 900])
            ),
            _choose_skewed(rng, ["431", "0431", None, "", "1", "2", "3", "feed only"]),
            rng.choice([None, "", "a.test"]),
            rng.choice([None, None, "Phishing", "Scamming"]),
            rng.choice([None, "Active", "Active", "active", "Offline"]),
            generate_nullable_array(
                [None, "", *VALID_ADDRESSES[:10], VALID_ADDRESSES[2].upper()]
            ),
            _maybe_inject_edge_case(
                rng,
                (
                    None,
                    generate_nullable_array(
                        [None, "", "NS1.test", "ns1.test", "Ü.test"]
                    ),
                ),
                [None],
            ),
            None,
        )
        for fetch_id in range(120)
    ]
    minimal_fetch = (
        999,
        to_utc_datetime(0),
        "bare",
        None,
        None,
        None,
        None,
        (None, ["alone.test"]),
        None,
    )
    return [*fetches, *rng.sample(fetches, 15), minimal_fetch]


def _generate_report_files(rng: Random) -> list[tuple]:
    months = [
        "2017-01",
        "2017-01",
        "2016-12",
        "0001-01",
        "9999-12",
        "2017-13",
        "2017-1",
        None,
        7,
    ]
    values = [
        3,
        -3,
        "4",
        2.5,
        3e20,
        "1e3",
        "n/a",
        "NaN",
        "1e999",
        None,
        True,
        [1],
        2**63,
    ]
    bodies = [
        None,
        "",
        "[]",
        "[[]]",
        '[["2017-01", 1]',
        '[["2017-01", 1]] x',
        '[["2017-01", 1]]]',
    ]
    bodies += [
        '[["2017-01", 1], 2]',
        '[["2017-01", 1], null]',
        '{"2017-01": 1}',
        "[['2017-01', 1]]",
    ]
    for _ in range(12):
        pairs = [[rng.choice(months), rng.choice(values)] for _ in range(25)]
        bodies.append(json.dumps([*pairs, ["2017-02"], ["2017-02", 1, 2]], indent=1))
    reports = [
        (series, body) for body in bodies for series in ("count", "mean", "Count")
    ]
    return [
        (file_id, f"run{file_id // 9}", to_utc_datetime(DAY), *report)
        for file_id, report in enumerate(reports)
    ]
