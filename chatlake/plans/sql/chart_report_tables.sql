WITH messages AS (FROM bucketed_messages)
${parts/charts}
