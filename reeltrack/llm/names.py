"""Common given names and surnames of the corpus's four languages: English, German, French and Spanish, and
words that make a name that of a place or body."""


def _both_cases(names: str) -> frozenset[str]:
    return frozenset(names.split()) | frozenset(names.upper().split())


GIVEN = _both_cases("""Aaron Abigail Adam Adrian Agnes Alan Albert Alejandro Alex Alexander Alexandra Alexandre Alfred Alice Alicia
Amanda Amelia Amy Ana Andrea Andreas Andrew Andrés Angela Anita Anja Anna Anne Anthony Antoine Antonio Arthur Ashley Astrid Audrey
Barbara Beatriz Ben Benjamin Bernard Bernd Betty Birgit Björn Bob Brandon Brenda Brian Bruno Camille Carl Carla Carlos Carmen Carol
Caroline Catherine Cécile Charles Charlotte Chloé Chris Christian Christina Christine Christopher Claire Clara Claudia Cristina Daniel
Daniela David Deborah Denis Dennis Diana Diego Dieter Donald Donna Dorothy Edward Elena Elisabeth Elizabeth Élodie Emily Emma Emmanuel
Enrique Eric Ernst Esther Eva Evelyn Felix Fernando Florian François Françoise Frank Frances Francisco Franz Frederick Friedrich Fritz
Gabriel Gabriela Gary George Georg Gérard Gerald Gerhard Gisela Gloria Gregory Guillaume Günter Hannah Hans Harold Harry Heather Heinz
Helen Helga Helmut Henri Henry Horst Hugo Ian Ignacio Ingrid Irene Isabel Isabelle Jack Jacob Jacqueline Jacques James Jane Janet Javier
Jean Jeffrey Jennifer Jessica Jim Joan João Joe Johann Johannes John Jonathan Jorge José Joseph Joshua Juan Judith Julia Julie Julien
Jürgen Justin Karen Karin Karl Katharina Katherine Kathleen Kelly Kenneth Kevin Klaus Kurt Larry Laura Lauren Laurent Lena Leon Linda Lisa
Louis Louise Lucas Lucía Luis Luisa Lukas Manfred Manuel Marco Margaret María Maria Marie Marion Mark Markus Marta Martha Martin Mary
Mathieu Matthew Matthias Max Megan Melissa Mercedes Michael Michel Michelle Miguel Monica Monika Monique Nancy Natalie Nathan Nicholas
Nicolas Nicole Nina Olivia Olivier Oscar Pablo Pamela Patricia Patrick Paul Paula Pedro Peter Petra Philip Philippe Pierre Pilar Rachel
Rafael Ralph Raúl Raymond Rebecca Renate Ricardo Richard Robert Roberto Roger Ronald Rosa Roy Ruth Ryan Sabine Samantha Samuel Sandra Sara
Sarah Scott Sebastian Sergio Sharon Silvia Simon Sofía Sophia Sophie Stefan Stefanie Stephanie Stephen Steven Susan Susanne Sylvie Teresa
Theodore Theresa Thérèse Thomas Tim Timothy Tobias Tom Tyler Ulrich Ursula Uwe Valérie Victor Victoria Vincent Virginie Walter Werner
William Wolfgang Yves Zachary""")
SURNAMES = _both_cases("""Adams Aguilar Alexander Allen Alonso Álvarez Anderson Andrews Armstrong Arnold Bailey Baker Barnes Bauer Baumann
Becker Bell Bennett Berger Bergmann Bernard Bertrand Blanc Blanco Bonnet Boyer Braun Brooks Brown Bryant Butler Campbell Carter Castillo
Castro Chen Clark Clarke Coleman Collins Cook Cooper Cox Cruz Davies Davis Delgado Diaz Díaz Dietrich Domínguez Dubois Dumont Dupont Durand
Edwards Ellis Evans Fernandez Fernández Fischer Fisher Flores Foster Fournier Frank Fuchs García Garcia Garnier Gauthier Gibson Gil Girard
Gomez Gómez Gonzalez González Graham Gray Green Griffin Gutiérrez Hall Hamilton Harris Harrison Hartmann Hayes Henderson Hernandez Hernández
Herrmann Hill Hoffmann Hofmann Howard Huber Hughes Jackson James Jenkins Jiménez Johnson Jones Jordan Kaiser Keller Kelly Kennedy Khan Kim
King Klein Koch Köhler König Krause Krüger Kumar Lambert Lange Laurent Lee Lefebvre Lehmann Leroy Lewis Long Lopez López Maier Marín Marshall
Martin Martinez Martínez Mason Mayer McDonald Mercier Meyer Miller Mitchell Molina Moore Morales Moreau Morel Moreno Morgan Morris Müller
Muñoz Murphy Murray Myers Navarro Nelson Neumann Nguyen O'Brien O'Connor Ortega Ortiz Owens Parker Patel Patterson Pérez Perez Perry Peters
Peterson Petit Phillips Powell Price Ramírez Ramirez Ramos Reed Reyes Reynolds Richard Richards Richardson Richter Rivera Robert Roberts
Robertson Robinson Rodriguez Rodríguez Rogers Romero Ross Rousseau Roux Rubio Ruiz Russell Sánchez Sanchez Sanders Sanz Schäfer Schmid
Schmidt Schmitt Schmitz Schneider Scholz Schröder Schubert Schulz Schulze Schwarz Scott Serrano Shaw Silva Simmons Simon Simpson Singh Smith
Spencer Stevens Stewart Suárez Sullivan Taylor Thomas Thompson Torres Tucker Turner Vázquez Vincent Vogel Wagner Walker Wallace Walter Wang
Ward Washington Watson Weber Webb Weiß Werner West White Williams Williamson Wilson Winkler Wolf Wood Woods Wright Young Zimmermann""")
PLACES = _both_cases("""Academy Airport Avenue Bank Bay Beach Boulevard Bridge Building Castle Cathedral Center Centre Church City College
Company Corporation County Court Creek District Drive Foundation Garden Gardens Hall Harbor Harbour Hill Hills Hospital Hotel House Inc
Institute Island Islands Lake Lane Library Mountain Museum Office Palace Park Path Place Port Post Prize River Road School Square Station
Street Theatre Tower Town University Valley Village Wood Woods Allee Brücke Dom Gasse Haus Kirche Platz Schloss Schule Stadt Straße Turm
Universität Château Gare Lycée Musée Place Pont Rue Université Avenida Calle Iglesia Museo Parque Plaza Puente Universidad""") - SURNAMES
