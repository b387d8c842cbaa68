"""Review sentiment classification and decision-support reports on Apache Spark."""

from starsift.functions.text import STOPWORDS, register_tokenizer
from starsift.jobs.models import load_model, save_model
from starsift.operators.corpus import bag_of_words, tokenize
from starsift.operators.evaluation import accuracy
from starsift.operators.naive_bayes import Model, train
from starsift.operators.profiles import FREQUENCY, PRESENCE, Profile
from starsift.operators.segments import train_and_predict
from starsift.session import build_session
from starsift.sources.scratch import scratch_scope
from starsift.sources.store import TableStore

__all__ = [
    "FREQUENCY",
    "PRESENCE",
    "STOPWORDS",
    "Model",
    "Profile",
    "TableStore",
    "accuracy",
    "bag_of_words",
    "build_session",
    "load_model",
    "register_tokenizer",
    "save_model",
    "scratch_scope",
    "tokenize",
    "train",
    "train_and_predict",
]
