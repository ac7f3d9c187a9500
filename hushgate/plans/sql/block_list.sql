SELECT blocker, blocked_user, last_seq FROM final_blocks
