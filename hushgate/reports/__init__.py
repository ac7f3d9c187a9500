"""Read-only reports on traffic, rules, users and topics, for moderators and operators."""
