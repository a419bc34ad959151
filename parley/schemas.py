"""Fixed schemas of the raw message archive and the label store."""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 leaves of the sender record, in the order the chat client writes them.
USER_FIELDS = [
    "_", "id", "is_self", "contact", "mutual_contact", "deleted", "bot",
    "bot_chat_history", "bot_nochats", "verified", "restricted", "min",
    "bot_inline_geo", "support", "scam", "apply_min_photo", "fake",
    "bot_attach_menu", "premium", "attach_menu_enabled", "bot_can_edit",
    "close_friend", "stories_hidden", "stories_unavailable",
    "contact_require_premium", "bot_business", "bot_has_main_app",
    "access_hash", "first_name", "last_name", "username", "phone", "photo",
    "status", "bot_info_version", "restriction_reason",
    "bot_inline_placeholder", "lang_code", "emoji_status", "usernames",
    "stories_max_id", "color", "profile_color", "bot_active_users",
]

USER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in USER_FIELDS])

# One landed message file. The file itself carries no path; readers add it.
RAW_MESSAGE_SCHEMA = T.StructType([
    T.StructField("crawling_date", T.StringType()),
    T.StructField("message_date", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("dialog", T.StringType()),
    T.StructField("post_author", T.StringType()),
    T.StructField("is_channel", T.StringType()),
    T.StructField("is_group", T.StringType()),
    T.StructField("user", USER_SCHEMA),
])

# The label store as written: one folder per category holds the other columns.
LABEL_STORE_SCHEMA = T.StructType([
    T.StructField("dialog", T.StringType()),
    T.StructField("message_date", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

# The columns training jobs read from the label store.
LABEL_READ_SCHEMA = T.StructType([
    T.StructField("message_date", T.StringType()),
    T.StructField("message_text", T.StringType()),
])

UNLABELLED = "undefined"
