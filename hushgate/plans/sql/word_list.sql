SELECT entry, last_seq FROM final_words
