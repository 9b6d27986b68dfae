"""Configuration for a pipeline run."""

from dataclasses import dataclass

from weekwatch.catalog import COMPANY_DOMAIN, Vocabulary
from weekwatch.models.autoencoder import AutoencoderSettings
from weekwatch.models.forest import ForestSettings
from weekwatch.operators.rules import RULES, Rule
from weekwatch.operators.scoring import ALERT_PERCENTILE
from weekwatch.operators.splitting import Shuffle


@dataclass(frozen=True)
class Settings:
    """Tunable parameters for a run.

    ``percentile`` is the validation error percentile above which a user-week is flagged.
    ``time_formats`` lists additional timestamp patterns for CSV files, and ``infer_times`` enables automatic format
    detection per file. ``firm_domain`` is the email domain that identifies company accounts during identity
    resolution.
    """

    words: Vocabulary = Vocabulary()
    shuffle: Shuffle = Shuffle()
    autoencoder: AutoencoderSettings = AutoencoderSettings()
    forest: ForestSettings = ForestSettings()
    percentile: float = ALERT_PERCENTILE
    rules: tuple[Rule, ...] = RULES
    time_formats: tuple[str, ...] = ()
    infer_times: bool = False
    firm_domain: str = COMPANY_DOMAIN
