"""Domain constants used as default parameter values."""

# Coins tracked when no coin table is given, with their aliases, in tagging priority order.
COIN_ALIASES = {
    "bitcoin": ["bitcoin", "btc", "₿"],
    "ethereum": ["ethereum", "eth", "ether"],
    "solana": ["solana", "sol"],
    "dogecoin": ["dogecoin", "doge"],
    "cardano": ["cardano", "ada"],
}

# Coins pinned to the top of the dashboard menu, in display order.
PINNED_COINS = ["bitcoin", "ethereum", "dogecoin"]

# Fields that may hold a post's votes, in order of precedence.
VOTE_FIELDS = ["upvotes", "ups", "score", "upvote_ratio"]

# Directory names in the landing zone.
RAW_PREFIX = "raw"
POST_FEED = "reddit"
PRICE_FEED = "coingecko"
POLLED_POST_SOURCE = "reddit/cryptocurrency"
QUOTE_BATCH_SOURCE = "crypto/coingecko"
PROCESSED_POST_PREFIX = "processed/reddit"

CURRENCY = "usd"

SENTIMENT_LABELS = ["negative", "neutral", "positive"]

# Minimum absolute mean score for a non-neutral label.
SENTIMENT_THRESHOLD = 0.2

# Text is truncated to this many code points for scoring; pass None to a scorer to use the full text.
MAX_SCORED_CHARS = 512

# Mean scores are rounded so that summation order cannot push a score across a threshold.
SCORE_DECIMALS = 9

POLL_SECONDS = 300
POSTS_PER_POLL = 20
RETENTION_DAYS = 7

# File limit and trigger interval for streaming micro-batches.
MAX_FILES_PER_TRIGGER = 60
TRIGGER_INTERVAL_SECONDS = 90

# Spark's file source skips files this much older than the newest. Set high so none are skipped.
MAX_FILE_AGE = "1000000d"

# Dashboard panel sizes.
HIGHLIGHT_COUNT = 5
PREVIEW_ROWS = 500
FALLBACK_RANGE_DAYS = 7
