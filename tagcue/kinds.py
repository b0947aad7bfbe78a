"""The kinds of token extracted from a message."""

TAG = "tag"
WORD = "word"
MENTION = "mention"
LOCATION = "location"

ALL_KINDS = (TAG, WORD, MENTION, LOCATION)
MODEL_KINDS = (TAG, WORD, MENTION)

# Used when a message has no tag, mention or location. Real tokens are lowercase, so they cannot collide with it.
PLACEHOLDER = "None"
