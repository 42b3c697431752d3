-- uses: spellings
FROM spellings
