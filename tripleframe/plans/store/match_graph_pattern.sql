WITH links AS @{iri_links}
SELECT article.subject AS work, created.object AS author, job.object AS organization, site.object AS place
FROM links article
JOIN links created ON created.subject = article.subject AND created.predicate = 'http://kg.example/ns#creator'
JOIN links job ON job.subject = created.object AND job.predicate = 'http://kg.example/ns#worksFor'
LEFT JOIN links site ON site.subject = job.object AND site.predicate = 'http://kg.example/ns#locatedIn'
WHERE article.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND article.object = 'http://kg.example/ns#Article'
  AND NOT EXISTS (
      FROM links published
      WHERE published.predicate = 'http://kg.example/ns#publisher'
        AND published.subject = article.subject AND published.object = job.object)
