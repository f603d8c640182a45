"""Default instruments to collect when no listings are provided."""

from candlemill.schemas import INDEX, STOCK

# Ten large Korean companies and the two main Korean indices, keyed by exchange code.
DEFAULT_WATCHLIST = {
    STOCK: {
        "005930": "Samsung Electronics",
        "000660": "SK Hynix",
        "005380": "Hyundai Motor",
        "035720": "Kakao",
        "035420": "NAVER",
        "051910": "LG Chem",
        "207940": "Samsung Biologics",
        "005490": "POSCO Holdings",
        "012330": "Hyundai Mobis",
        "068270": "Celltrion",
    },
    INDEX: {"KS11": "KOSPI", "KQ11": "KOSDAQ"},
}
