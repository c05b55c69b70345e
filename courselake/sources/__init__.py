"""Source data readers, and access to the relational database that reports are published to."""
