"""Payment fraud study: losses prevented versus review workload for mobile money transactions."""
