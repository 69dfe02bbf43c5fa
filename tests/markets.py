"""Small market datasets for tests. All values are synthetic, and many are deliberately invalid."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from minutebars.sources.tables import SCHEMAS, table_path

EDGE_CASE_TICKERS = [
    None,
    "",
    " ",
    "aaa",
    "AAA ",
    'A,"B"',
    "É\xa0",
    "𝔸",
    "Ａ",
    "#1",
    "a\\",
    "X" * 320,
]
EDGE_CASE_DATES = [
    None,
    "",
    *"2015-07-09 20150732 20150229 18991231 2015070 20150704 ٢٠١٥٠٧٠١".split(),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "09:16:00 ",
    *"9:41 25:10:00 24:00:00 09:60:00 00:00:00 23:59:59".split(),
]
EDGE_CASE_NUMBERS = [
    *["", " ", " 7 ", "\t7", '"7"', '"7', "1_0", "1" * 400],
    *"NA NaN Infinity -Infinity inf 1e999 1f 2d 0x1p3 +7 -0 7. .5 . 1e2 1E-2 1e 1.2.3 ٧".split(),
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",",
    ",,,,,,,,",
    "# a note",
    "1;AAA;20150701",
    "transid,ticker",
]
TRADING_SESSIONS = [("09:16:00", "10:30:00"), ("09:21:00", "09:24:00")]
MAX_BARS_PER_DAY = {"AAA": 40, "BBB": 12, "C&D": 8, "E-F": 4, "THIN": 1, "FLAT": 14}
EDGE_CASE_SIDES = [None, "", "BUY", " Buy", "sell ", "\tbuy", "transfer"]


def write_market(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


class MessyMarket:
    """Generates a few thousand rows with frequent nulls, ties, duplicates and malformed text."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        calendar_days = (
            date(2015, 6, 1) + timedelta(days=offset) for offset in range(145)
        )
        self.days = [
            day for day in calendar_days if day.weekday() < 5 and day.day != 17
        ]

    def write(self, data_dir: Path) -> str:
        """Write all tables to ``data_dir``."""
        bars = self._bars()
        feed = self._feed(bars)
        return write_market(
            data_dir,
            minute_bars=bars,
            bar_feed=feed,
            trade_fills=self._fills(
                bars[:400] + [message[2:] for message in feed[:400]]
            ),
            baskets=self._baskets(),
            trading_days=[
                (f"{day:%Y%m%d}", *self._random.choice(TRADING_SESSIONS))
                for day in self.days
            ],
            raw_lines=self._lines(bars),
            source_files=[
                (1, "a.csv", datetime(2015, 10, 7, 2)),
                (2, "A.csv", datetime(2015, 10, 7, 2)),
                (3, "", datetime(2015, 10, 7, 3)),
                (4, "b/c=d.csv", datetime(2015, 10, 8, 4)),
                (5, "b/c=d.csv", datetime(2015, 10, 8, 4)),
                (8, "a.csv", datetime(2015, 10, 9, 1)),
                (9, "early.csv", datetime(2015, 10, 6, 23, 59, 59)),
            ],
            corporate_actions=self._notices(),
        )

    def _mostly(self, default, edge_cases: list, edge_case_rate: float = 0.04):
        return (
            self._random.choice(edge_cases)
            if self._random.random() < edge_case_rate
            else default
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
        self._random.shuffle(rows)
        return rows

    def _bar(self, ticker: str, timestamp: datetime, base_price: float) -> tuple:
        rng = self._random
        tick_offsets = [0] if ticker == "FLAT" else range(-4, 5)
        open_price, close_price = (
            round(base_price + 0.05 * rng.choice(tick_offsets), 2) for _ in range(2)
        )
        ohlc = [
            open_price,
            max(open_price, close_price) + 0.25,
            min(open_price, close_price) - 0.25,
            close_price,
        ]
        edge_case_prices = (
            [None]
            if ticker == "FLAT"
            else [None, None, None, 0.0, -1.0, base_price * 7]
        )
        return (
            self._mostly(
                str(rng.randrange(1, 30)), [None, "", "\N{BYTE ORDER MARK}1", "007"]
            ),
            self._mostly(ticker, EDGE_CASE_TICKERS),
            self._mostly(f"{timestamp:%Y%m%d}", EDGE_CASE_DATES),
            self._mostly(f"{timestamp:%H:%M:%S}", EDGE_CASE_TIMES),
            *[self._mostly(price, edge_case_prices, 0.02) for price in ohlc],
            self._mostly(
                float(rng.choice([10, 100, 100, 1000, 10_000])), [None, 0.0, -5.0, 3e9]
            ),
        )

    def _session(
        self, ticker: str, start: datetime, base_price: float, num_bars: int
    ) -> list[tuple]:
        offsets = (self._random.randrange(150) * 30 for _ in range(num_bars))
        return [
            self._bar(ticker, start + timedelta(seconds=offset), base_price)
            for offset in offsets
        ]

    def _bars(self) -> list[tuple]:
        market_returns = [self._random.gauss(0, 0.02) for _ in self.days]
        bars = []
        for ticker, max_bars in MAX_BARS_PER_DAY.items():
            base_price = 100.05
            for day, market_return in zip(self.days, market_returns):
                if ticker != "FLAT":
                    base_price = round(
                        base_price
                        * (1.004 + market_return + self._random.gauss(0, 0.01)),
                        2,
                    )
                start = datetime(day.year, day.month, day.day, 9, 16)
                bars += self._session(
                    ticker, start, base_price, self._random.randint(0, max_bars)
                )
        bars += [
            ("1", "ZERO", "20150601", "09:16:00", 0.0, 0.0, 0.0, 0.0, 0.0),
            ("2", "ZERO", "20150602", "09:16:00", 5.0, 5.0, 5.0, 5.0, 0.0),
            ("3", "BLANK", "20150601", "09:16:00", None, None, None, None, None),
            ("4", "UNDATED", None, "09:16:00", 1.0, 9000.0, 1.0, 1.0, 1.0),
            ("5", "TWO\nLINES\r", "20150601\n", "09:16:00\n", 1.0, 1.0, 1.0, 1.0, 1.0),
            (None,) * 9,
        ]
        return self._with_copies(bars)

    def _feed(self, bars: list[tuple]) -> list[tuple]:
        session_starts = [
            datetime(2015, 10, *start)
            for start in [(13, 9, 16), (14, 23, 30), (20, 10, 0)]
        ]
        live_bars = [
            bar
            for start in session_starts
            for ticker, num_bars in {"AAA": 80, "BBB": 15, "FLAT": 15}.items()
            for bar in self._session(ticker, start, 100.05, num_bars)
        ]
        corrections = [
            (*bar[:4], *self._random.choice(live_bars)[4:])
            for bar in self._random.choices(live_bars, k=80) + bars[:40]
        ]
        messages = []
        for message_id, bar in enumerate(live_bars + corrections):
            try:
                base_time = max(
                    datetime.strptime(f"{bar[2]}{bar[3]}", "%Y%m%d%H:%M:%S"),
                    session_starts[0],
                )
            except ValueError:
                base_time = self._random.choice(session_starts)
            delay = self._mostly(5, [-1, 0, 600, 600.000001, 601, 200_000], 0.3)
            messages.append(
                (message_id * 7 % 1009, base_time + timedelta(seconds=delay), *bar)
            )
        return self._with_copies(messages)

    def _fills(self, bars: list[tuple]) -> list[tuple]:
        fills = []
        for fill_id, (_, ticker, day, time, *_) in enumerate(bars):
            try:
                offset = timedelta(
                    seconds=self._random.choice([-1, 0, 1, 599, 600, 601])
                )
                fill_time = (
                    datetime.strptime(f"{day} {time}", "%Y%m%d %H:%M:%S") + offset
                )
                day, time = f"{fill_time:%Y%m%d}", f"{fill_time:%H:%M:%S}"
            except ValueError:
                pass
            fills.append(
                (
                    fill_id,
                    fill_id // 2,
                    self._mostly(self._random.choice([1, 1, 2, 3]), [None]),
                    ticker,
                    day,
                    time,
                    self._mostly(
                        self._random.choice(["buy", "sell"]), EDGE_CASE_SIDES, 0.1
                    ),
                    self._mostly(
                        self._random.choice([1, 10, 10, 20, 100]), [None, 0, -3]
                    ),
                    self._mostly(100.0, [None, 0.0]),
                    self._mostly(100 + self._random.randint(-9, 9) / 100, [None, 0.0]),
                )
            )
        return self._with_copies(fills)

    def _baskets(self) -> list[tuple]:
        ticker_lists = [
            None,
            [],
            [None],
            ["AAA", "AAA", None, "BBB"],
            ["ZERO", "BLANK", "?"],
            EDGE_CASE_TICKERS,
        ]
        return [
            (basket_id, basket_id % 4 or None, None, tickers)
            for basket_id, tickers in enumerate(ticker_lists)
        ]

    def _notices(self) -> list[tuple]:
        rng = self._random
        dates = [
            *(f"{day:%Y%m%d}" for day in self.days[::9]),
            "20050103",
            "20150704",
            "20151201",
        ]
        notices = [
            (
                notice_id * 7 % 61,
                datetime(2015, 5, rng.randint(1, 3)),
                self._mostly(
                    rng.choice([*MAX_BARS_PER_DAY, "UNLISTED"]), EDGE_CASE_TICKERS, 0.1
                ),
                self._mostly(rng.choice(dates), EDGE_CASE_DATES, 0.1),
                self._mostly(
                    rng.choice([0.5, 1.0, 1.02, 1.25, 5.0]), [None, 0.0, -2.0], 0.2
                ),
            )
            for notice_id in range(60)
        ]
        return self._with_copies(notices)

    def _lines(self, bars: list[tuple]) -> list[tuple]:
        field_counts = {1: 9, 2: 8, 3: 9, 4: 10, 5: 11, 6: 9}
        lines = []
        for line_id, bar in enumerate(
            bar for bar in bars[:900] if "\n" not in str(bar[1])
        ):
            file_id = self._random.choice(list(field_counts))
            fields = ["" if value is None else str(value) for value in bar]
            fields[0] = fields[0].lstrip("\N{BYTE ORDER MARK}")
            fields += ["12", "note"]
            fields[4:] = [
                self._mostly(field, EDGE_CASE_NUMBERS, 0.08) for field in fields[4:]
            ]
            line = ",".join(
                fields[: self._mostly(field_counts[file_id], [1, 3, 9, 11])]
            )
            lines.append(
                (line_id * 3, file_id, self._mostly(line, EDGE_CASE_LINES, 0.08))
            )
        return [*lines, (-1, 7, "  ")]
