"""The trading rules: which indicator values mean BUY, SELL or HOLD, and why."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import TOLERANCE, exceeds

BUY = "BUY"
SELL = "SELL"
HOLD = "HOLD"

# Reason messages shown to subscribers. Placeholders are filled with the configured thresholds.
NEGATIVE_NEWS = "Negative Sentiment"
POSITIVE_NEWS = "Positive Sentiment"
OVERBOUGHT = "Overbought (RSI > {:g})"
OVERSOLD = "Oversold (RSI < {:g})"
ABOVE_BAND = "Price {:g}% above EMA"
BELOW_BAND = "Price {:g}% below EMA"
NO_SIGNAL = "No signal"


class Rule(NamedTuple):
    """The sell and buy conditions of a trading rule. The sell condition takes precedence."""

    sells: Column
    buys: Column
    sell_reason: str
    buy_reason: str

    @property
    def action(self) -> Column:
        """SELL, BUY, or null if the rule does not fire."""
        return F.when(self.sells, SELL).when(self.buys, BUY)

    @property
    def reason(self) -> Column:
        """The reason message for ``action``."""
        return F.when(self.sells, self.sell_reason).when(self.buys, self.buy_reason)

    @property
    def vote(self) -> Column:
        """The action of this rule alone, defaulting to HOLD."""
        return self.action.otherwise(HOLD)


@dataclass(frozen=True)
class SignalRules:
    """Thresholds for the three signal rules. Comparisons are strict, and null and NaN never match."""

    overbought: float = 70
    oversold: float = 30
    band: float = 0.05
    sentiment: float = 0.5
    tolerance: float = TOLERANCE

    def sentiment_rule(self, score: str = "sentiment_score") -> Rule:
        """Sell on strongly negative sentiment and buy on strongly positive sentiment."""
        return Rule(
            exceeds(-self.sentiment, F.col(score), self.tolerance),
            exceeds(F.col(score), self.sentiment, self.tolerance),
            NEGATIVE_NEWS,
            POSITIVE_NEWS,
        )

    def rsi_rule(self, rsi: str = "rsi") -> Rule:
        """Sell when the RSI is above the overbought threshold and buy when it is below the oversold threshold."""
        return Rule(
            exceeds(F.col(rsi), self.overbought, self.tolerance),
            exceeds(self.oversold, F.col(rsi), self.tolerance),
            OVERBOUGHT.format(self.overbought),
            OVERSOLD.format(self.oversold),
        )

    def band_rule(self, ema: str = "ema", close: str = "closing_price") -> Rule:
        """Sell above a band around the EMA and buy below it."""
        return Rule(
            exceeds(F.col(close), F.col(ema) * (1 + self.band), self.tolerance),
            exceeds(F.col(ema) * (1 - self.band), F.col(close), self.tolerance),
            ABOVE_BAND.format(100 * self.band),
            BELOW_BAND.format(100 * self.band),
        )

    def by_priority(self) -> dict[str, Rule]:
        """Return the rules keyed by name, highest priority first: sentiment, RSI, price band."""
        return {
            "sentiment": self.sentiment_rule(),
            "rsi": self.rsi_rule(),
            "band": self.band_rule(),
        }

    def decision(self) -> dict[str, Column]:
        """Return the ``action`` and ``reason`` of the first rule that fires, for ``DataFrame.withColumns``."""
        rules = self.by_priority().values()
        return {
            "action": F.coalesce(*(rule.action for rule in rules), F.lit(HOLD)),
            "reason": F.coalesce(*(rule.reason for rule in rules), F.lit(NO_SIGNAL)),
        }


DEFAULT_RULES = SignalRules()
# Posted values have no floating-point error from our aggregations, so they are compared without a tolerance.
EXACT_RULES = SignalRules(tolerance=0.0)


def direction(action: Column) -> Column:
    """Return the sign that converts a price move to a signal's gain: 1 for BUY, -1 for SELL, otherwise null."""
    return F.when(action == BUY, 1).when(action == SELL, -1)
