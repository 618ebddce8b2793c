SELECT word, n FROM counts
