-- uses: exploration_coded
FROM exploration_coded
